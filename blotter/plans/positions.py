"""Positions for incidents that lack one, taken from incidents at the same place."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import located
from blotter.operators.lookup import broadcast_if_small, materialized
from blotter.plans import sql_text as q
from blotter.plans.profiles import address_key


def mean_positions(known: DataFrame, wanted: DataFrame, keys: list[str], found: str) -> DataFrame:
    """The mean position of ``known`` rows for each of the ``wanted`` keys, as a struct named ``found``."""
    asked = materialized(wanted.select(*keys).distinct())
    means = known.join(broadcast_if_small(asked), keys, "left_semi").groupBy(*keys).agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return broadcast_if_small(means.select(*keys, F.struct("lat", "lon").alias(found)), bounded_by=asked)


def fill_missing_positions(incidents: DataFrame) -> DataFrame:
    """``incident_id``, ``lat``, ``lon`` and ``position_source`` of every incident row.

    A known position stays (source ``recorded``).  Others get the mean of the
    known positions in the same reporting district at the same address
    (``address``), else of those in the district (``district``), else none
    (``none``).  Addresses are compared without case and extra white space.

    Only rows without a position, a small part, are joined; means are computed
    for the places they ask for, and never from filled positions.
    """
    # A blank address is an address too, a missing one is not.
    address = F.when(F.col("location").isNotNull(), F.coalesce(address_key("location"), F.lit("")))
    rows = incidents.select("incident_id", "district_no", address.alias("address"), "lat", "lon")
    known, missing = rows.where(located("lat", "lon")), rows.where(~located("lat", "lon"))
    by_address = mean_positions(known, missing, ["district_no", "address"], "by_address")
    by_district = mean_positions(known, missing, ["district_no"], "by_district")
    filled = missing.join(by_address, ["district_no", "address"], "left").join(by_district, "district_no", "left")

    def pick(field: str) -> Column:
        return F.coalesce(F.col("by_address")[field], F.col("by_district")[field]).alias(field)

    source = F.when(F.col("by_address").isNotNull(), "address").when(F.col("by_district").isNotNull(), "district").otherwise("none")
    recorded = known.select("incident_id", "lat", "lon", F.lit("recorded").alias("position_source"))
    return recorded.unionByName(filled.select("incident_id", pick("lat"), pick("lon"), source.alias("position_source")))


FILL_MISSING_POSITIONS_SQL = f"""
WITH r AS (
  SELECT incident_id, district_no, trim(regexp_replace(upper(location), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS address, lat, lon,
         {q.located()} AS known
  FROM {q.INCIDENTS} i),
a AS (SELECT district_no, address, avg(lat) AS lat, avg(lon) AS lon FROM r WHERE known GROUP BY ALL),
d AS (SELECT district_no, avg(lat) AS lat, avg(lon) AS lon FROM r WHERE known GROUP BY ALL)
SELECT incident_id, CASE WHEN known THEN r.lat ELSE coalesce(a.lat, d.lat) END AS lat,
       CASE WHEN known THEN r.lon ELSE coalesce(a.lon, d.lon) END AS lon,
       CASE WHEN known THEN 'recorded' WHEN a.lat IS NOT NULL THEN 'address' WHEN d.lat IS NOT NULL THEN 'district' ELSE 'none' END AS position_source
FROM r LEFT JOIN a USING (district_no, address) LEFT JOIN d USING (district_no)
"""
