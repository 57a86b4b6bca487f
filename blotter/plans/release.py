"""Incident records for publication, without details that single out a victim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import age_group, signed_int, strict_date
from blotter.operators import broadcast_if_small, materialized
from blotter.plans import sql_text as q
from blotter.plans.profiles import with_area

# Incidents that have to share a combination of details before it is published.
LEAST_SHARED = 5
PLACE_AND_TIME = ("area", "year")
VICTIM_DETAILS = ("age_group", "victim_sex", "victim_descent")
# Details given up together, step by step.
BLANKED = (("victim_descent",), ("age_group", "victim_sex"))


def with_shared_ids(records: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``n_ids``, the number of different incidents that share the record's ``keys``; nulls count as equal."""
    counts = records.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(F.count_distinct("incident_id").alias("n_ids"))
    counts = materialized(counts)
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    return records.join(broadcast_if_small(counts), same).drop(*[f"of_{k}" for k in keys])


def public_incident_release(incidents: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """One row per published record: ``area``, ``year``, ``crime_code``, ``age_group``, ``victim_sex``, ``victim_descent``.

    A record is a distinct combination of these with the report number, the
    year being that of a strict report date.  It is published whole if at least
    ``least`` incidents share its area, year and victim details.  The others
    lose the victim's descent, then age group and sex too, until enough of the
    incidents left at that step share what remains; records that never get there
    are withheld, like those without an area or a year.
    """
    keys = [*PLACE_AND_TIME, *VICTIM_DETAILS]
    rows = with_area(incidents).withColumns({"year": F.year(strict_date("date_reported")), "age_group": age_group(signed_int("victim_age"))})
    left = rows.where("year is not null").select("incident_id", *PLACE_AND_TIME, "crime_code", *VICTIM_DETAILS).distinct()
    columns, published = left.columns[1:], None
    for blanked in ((), *BLANKED):
        if blanked:
            # Few incidents are left per combination, so what goes on to the next step is small.
            left = materialized(judged.where(F.col("n_ids") < least).drop("n_ids"))
            keys = [k for k in keys if k not in blanked]
            left = left.withColumns({k: F.lit(None).cast("string") for k in blanked})
        judged = with_shared_ids(left, keys)
        shared = judged.where(F.col("n_ids") >= least).select(*columns)
        published = shared if published is None else published.unionByName(shared)
    return published


PUBLIC_INCIDENT_RELEASE_SQL = f"""
WITH r AS (SELECT DISTINCT incident_id, {q.area_key()} AS area, {q.strict_year("date_reported")} AS year, crime_code,
                  {q.age_group(q.signed_int("victim_age"))} AS age_group, victim_sex, victim_descent FROM {q.INCIDENTS} i),
a AS (SELECT *, count(DISTINCT incident_id) OVER (PARTITION BY area, year, age_group, victim_sex, victim_descent) AS n
      FROM r WHERE area IS NOT NULL AND year IS NOT NULL),
b AS (SELECT * EXCLUDE n, count(DISTINCT incident_id) OVER (PARTITION BY area, year, age_group, victim_sex) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(DISTINCT incident_id) OVER (PARTITION BY area, year) AS n FROM b WHERE n < 5)
SELECT area, year, crime_code, age_group, victim_sex, victim_descent FROM a WHERE n >= 5
UNION ALL SELECT area, year, crime_code, age_group, victim_sex, NULL FROM b WHERE n >= 5
UNION ALL SELECT area, year, crime_code, NULL, NULL, NULL FROM c WHERE n >= 5
"""
