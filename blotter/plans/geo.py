"""Geographic reports: distances to stations, nearest stations, bands and hot spots.

Stations are a small lookup table (tens of rows).  Reports that pair an
incident with its own division's station broadcast the station table after a
size check.  Reports that need *every* station for each incident (the
nearest station) compile a short station list into one expression: one pass
over the incidents, no join and no shuffle of incident rows.  Long station lists
are joined on map cells.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.functions import located, planar_km, range_label, station_key, upper_key
from blotter.functions.geo import KM_PER_DEGREE
from blotter.operators import broadcast_if_small, materialized
from blotter.plans import sql_text as q
from blotter.plans.reports import incidents_at_stations

# Distance bands, in km, from a division's own station.
DISTANCE_BAND_BOUNDS = (1, 3, 5)
DISTANCE_BAND_LABELS = ("0-1 km", "1-3 km", "3-5 km", "5 km and over")

# Size of a hot-spot map cell, in degrees.
CELLS_PER_DEGREE = 100


def incident_station_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located incident with the station of its recorded area and their distance.

    ``distance_km`` takes the cosine of the station latitude in degrees;
    ``distance_km_as_written`` passes the degree number to the cosine as
    radians, as the weapon-mentions report does.  Both are null when a
    coordinate is.
    """
    paired = incidents_at_stations(
        incidents.select("incident_id", "area_name", "lat", "lon"), stations
    )
    as_written = planar_km("lat", "lon", "slat", "slon", cos_of_degrees=True)
    return paired.select(
        "incident_id",
        "area_name",
        "station_id",
        "distance_km",
        as_written.alias("distance_km_as_written"),
    )


INCIDENT_STATION_DISTANCE_SQL = f"""
SELECT i.incident_id, s.skey AS area_name, s.station_id,
       {q.planar_km("i.lat", "i.lon", "s.lat", "s.lon")} AS distance_km,
       {q.planar_km("i.lat", "i.lon", "s.lat", "s.lon", cos_of_degrees=True)} AS distance_km_as_written
FROM {q.INCIDENTS} i JOIN {q.stations()} s ON upper(i.area_name) = s.skey
WHERE {q.off_null_island("i.lat", "i.lon")}
"""


def distance_bands_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents per division and distance band from the division's own station."""
    paired = incidents_at_stations(incidents.select("area_name", "lat", "lon"), stations)
    band = range_label("distance_km", DISTANCE_BAND_BOUNDS, DISTANCE_BAND_LABELS, "unknown")
    return paired.groupBy("area_name", band.alias("band")).agg(F.count("*").alias("n_incidents"))


DISTANCE_BANDS_BY_DIVISION_SQL = f"""
WITH p AS (
  SELECT s.skey AS area_name, {q.planar_km("i.lat", "i.lon", "s.lat", "s.lon")} AS d
  FROM {q.INCIDENTS} i JOIN {q.stations()} s ON upper(i.area_name) = s.skey
  WHERE {q.off_null_island("i.lat", "i.lon")})
SELECT area_name, CASE WHEN d IS NULL THEN 'unknown' WHEN d < 1 THEN '0-1 km' WHEN d < 3 THEN '1-3 km'
                       WHEN d < 5 THEN '3-5 km' ELSE '5 km and over' END AS band,
       count(*) AS n_incidents
FROM p GROUP BY 1, 2
"""


# Up to this many stations the nearest-station search is unrolled into one
# compiled expression over the station values; larger tables are searched by map cells.
UNROLLED_STATIONS_MAX = 64
# Sides of those cells in degrees; the last hold every position.
CELL_SIDES = (0.1, 1.0, 10.0, 1000.0)


def _station_element() -> Column:
    return F.struct(
        F.col("lat").alias("slat"),
        F.col("lon").alias("slon"),
        F.col("station_id").alias("station_id"),
        F.col("division").alias("division"),
        station_key("division").alias("skey"),
    )


def _candidate(slat: Column, slon: Column, station_id: Column, division: Column, skey: Column) -> Column:
    return F.struct(
        planar_km(F.col("lat"), F.col("lon"), slat, slon).alias("distance_km"),
        station_id.cast("int").alias("station_id"),
        division.cast("string").alias("division"),
        skey.cast("string").alias("skey"),
    )


def _sql_number(value) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def _sql_text(value) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _candidate_sql(station) -> str:
    """One station's candidate struct as SQL text, with its values as literals."""
    slat, slon = _sql_number(station.slat), _sql_number(station.slon)
    station_id = "CAST(NULL AS INT)" if station.station_id is None else f"CAST({int(station.station_id)} AS INT)"
    distance = (
        f"{KM_PER_DEGREE!r}D * sqrt(pow(lat - {slat}, 2) + pow((lon - {slon}) * cos(radians({slat})), 2))"
    )
    return (
        f"named_struct('distance_km', {distance}, 'station_id', {station_id}, "
        f"'division', {_sql_text(station.division)}, 'skey', {_sql_text(station.skey)})"
    )


def with_nearest_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``nearest``: the struct (distance_km, station_id, division, skey) of the
    station closest to each located incident, ties by station id.

    Keeps located incidents only (both coordinates present, not (0, 0)).  Every
    station with a position is a candidate, whatever the incident's recorded
    area; without any, ``nearest`` has null fields.

    Up to ``UNROLLED_STATIONS_MAX`` stations, their values are fetched with a
    bounded read, as a broadcast would fetch them, and the search is a single
    ``least`` over one candidate per station.  Larger tables give the same
    result through joins on map cells.
    """
    rows = incidents.where(located("lat", "lon"))
    placed = stations.where(F.col("lat").between(-90, 90) & F.col("lon").between(-360, 360))
    placed = placed.select(_station_element().alias("s")).select("s.*")
    # One bounded read both proves the table small and fetches its values.
    values = placed.limit(UNROLLED_STATIONS_MAX + 1).collect()
    if len(values) > UNROLLED_STATIONS_MAX:
        return _nearest_by_cells(rows, placed)
    # One SQL expression, parsed once: building it column by column would
    # cost one driver-to-JVM call per node.
    candidates = [_candidate_sql(v) for v in values]
    if len(candidates) < 2:
        nowhere = Row(slat=None, slon=None, station_id=None, division=None, skey=None)
        return rows.withColumn("nearest", F.expr((candidates or [_candidate_sql(nowhere)])[0]))
    return rows.withColumn("nearest", F.expr(f"least({', '.join(candidates)})"))


def _nearest_by_cells(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``nearest`` by joining the distinct positions with the stations around them.

    Whatever lies outside a cell and its eight neighbours is at least one side
    away, so a station nearer than that is the answer.  The other positions go
    on to larger cells.
    """
    narrowest = stations.agg(F.min(F.cos(F.radians("slat")))).first()[0]
    waiting, found = rows.select("lat", "lon").distinct(), []
    candidate = _candidate(*(F.col(c) for c in ("slat", "slon", "station_id", "division", "skey")))
    for side in CELL_SIDES:
        around = stations
        for cell, degrees in (("cell_y", "slat"), ("cell_x", "slon")):
            own = F.floor(F.col(degrees) / side)
            around = around.withColumn(cell, F.explode(F.array(own - 1, own, own + 1)))
        cells = waiting.withColumns({"cell_y": F.floor(F.col("lat") / side), "cell_x": F.floor(F.col("lon") / side)})
        best = cells.join(around, ["cell_y", "cell_x"], "left").groupBy("lat", "lon").agg(F.min(candidate).alias("nearest"))
        best = materialized(best)
        sure = F.coalesce(F.col("nearest.distance_km") < KM_PER_DEGREE * side * narrowest, F.lit(False))
        last = side == CELL_SIDES[-1]
        found.append(best if last else best.where(sure))
        waiting = best.where(~sure).select("lat", "lon")
    answers = reduce(DataFrame.unionByName, found)
    return rows.join(answers, ["lat", "lon"]).select(*rows.columns, "nearest")


def nearest_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """For each located incident, the nearest station by planar distance."""
    rows = with_nearest_station(incidents.select("incident_id", "lat", "lon"), stations)
    return rows.select(
        "incident_id",
        F.col("nearest.station_id").alias("station_id"),
        F.col("nearest.division").alias("division"),
        F.col("nearest.distance_km").alias("distance_km"),
    )


NEAREST_STATION_PER_INCIDENT_SQL = f"""
SELECT i.incident_id, n.station_id, n.division, n.distance_km
FROM (SELECT incident_id, lat, lon FROM {q.INCIDENTS} x WHERE {q.located()}) i,
LATERAL (SELECT s.station_id, s.division, {q.planar_km("i.lat", "i.lon", "s.lat", "s.lon")} AS distance_km
         FROM police_stations s ORDER BY distance_km, s.station_id LIMIT 1) n
"""


def incidents_nearer_other_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per recorded area, located incidents nearer to another division's station.

    Considers located incidents whose upper-cased area name equals some
    station key; an incident is ``nearer_other`` when its nearest station (all
    stations, ties by station id) has a different key.
    """
    keys = stations.select(station_key("division").alias("k")).distinct()
    rows = incidents.select("area_name", "lat", "lon").withColumn("area_key", upper_key("area_name"))
    rows = rows.join(broadcast_if_small(keys, bounded_by=stations), F.col("area_key") == F.col("k"), "left_semi")
    nearest = with_nearest_station(rows, stations)
    per_area = nearest.groupBy("area_key").agg(
        F.count("*").alias("n_incidents"),
        F.count_if(F.col("nearest.skey") != F.col("area_key")).alias("n_nearer_other"),
    )
    return per_area.withColumn(
        "pct_nearer_other", F.col("n_nearer_other").cast("double") / F.col("n_incidents") * 100
    )


INCIDENTS_NEARER_OTHER_STATION_SQL = f"""
WITH i AS (SELECT upper(area_name) AS area_key, lat, lon
           FROM {q.INCIDENTS} x WHERE {q.located()} AND upper(area_name) IN (SELECT skey FROM {q.stations()})),
n AS (SELECT i.area_key, m.skey AS nearest_key
      FROM i, LATERAL (SELECT s.skey, {q.planar_km("i.lat", "i.lon", "s.lat", "s.lon")} AS dist
                       FROM {q.stations()} s ORDER BY dist, s.station_id LIMIT 1) m)
SELECT area_key, count(*) AS n_incidents, CAST(count_if(nearest_key <> area_key) AS BIGINT) AS n_nearer_other,
       CAST(count_if(nearest_key <> area_key) AS DOUBLE) / count(*) * 100 AS pct_nearer_other
FROM n GROUP BY area_key
"""


def grid_hotspots(incidents: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` map cells of 1/100 degree holding the most located incidents.

    Cells are ``floor(lat * 100), floor(lon * 100)``; ties go to the smaller
    cell_y, then cell_x.  The final top-n is planned as a per-task top-n
    followed by one merge, so no full sort of the cells happens.
    """
    rows = incidents.where(located("lat", "lon")).select(
        F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("bigint").alias("cell_y"),
        F.floor(F.col("lon") * CELLS_PER_DEGREE).cast("bigint").alias("cell_x"),
    )
    counts = rows.groupBy("cell_y", "cell_x").agg(F.count("*").alias("n_incidents"))
    order = [F.desc("n_incidents"), F.asc("cell_y"), F.asc("cell_x")]
    top = counts.orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "cell_y", "cell_x", "n_incidents")


GRID_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_y, CAST(floor(lon * 100) AS BIGINT) AS cell_x,
                  count(*) AS n_incidents
           FROM {q.INCIDENTS} i WHERE {q.located()} GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_incidents DESC, cell_y, cell_x) AS INTEGER) AS rank, * FROM c)
SELECT rank, cell_y, cell_x, n_incidents FROM r WHERE rank <= 50
"""

