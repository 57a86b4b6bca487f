"""Where further police stations would bring incidents closest to a station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import located, planar_km
from blotter.functions.geo import KM_PER_DEGREE
from blotter.operators import broadcast_if_small, materialized
from blotter.plans import sql_text as q
from blotter.plans.geo import CELLS_PER_DEGREE, with_nearest_station

SITES = 3
# Squares on which incidents are summed up before sites are compared, and how far their middle is from any point in them.
SQUARES_PER_DEGREE = 500
SQUARE_KM = KM_PER_DEGREE * 0.71 / SQUARES_PER_DEGREE
# Blocks of doubling sides in which points meet sites; one block of the last size holds every place.
BLOCK_SIZES = 16
# A site and its blocks take some 50 bytes a row.
BROADCAST_BLOCKS = 1_000_000


def sites_in_reach(points: DataFrame, sites: DataFrame, reach: Column) -> DataFrame:
    """Pairs of a point and a site that may lie within ``reach`` km of it, with their distance as ``site_km``.

    ``points`` have ``lat`` and ``lon``, ``sites`` have ``site_lat`` and
    ``site_lon``.  No site within reach is missed; some farther ones are
    included.  Each point looks into the few blocks around it whose side suits
    its reach, so a point never meets all sites unless they are all near.
    """
    degrees = reach / KM_PER_DEGREE
    # A degree of longitude shrinks towards the poles; points near one look everywhere.
    edge = F.abs("lat") + degrees
    span = degrees / F.cos(F.radians(edge)) + 1e-9
    fitting = F.greatest(F.lit(0), F.ceil(F.log2(span * (CELLS_PER_DEGREE / 2)))).cast("int")
    size = F.when((edge < 89) & (fitting < BLOCK_SIZES), fitting).otherwise(BLOCK_SIZES)
    everywhere = F.col("size") == BLOCK_SIZES

    def block(degree: Column) -> Column:
        return F.floor(degree * CELLS_PER_DEGREE / F.pow(F.lit(2.0), F.col("size"))).cast("long")

    def blocks(degree: str) -> Column:
        around = F.sequence(block(F.col(degree) - F.col("span")), block(F.col(degree) + F.col("span")))
        return F.explode(F.when(everywhere, F.array(F.lit(0).cast("long"))).otherwise(around))

    def own_block(degree: str) -> Column:
        return F.when(everywhere, F.lit(0).cast("long")).otherwise(block(F.col(degree)))

    looking = points.withColumns({"span": span, "size": size}).withColumn("block_y", blocks("lat")).withColumn("block_x", blocks("lon"))
    placed = sites.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIZES))))
    placed = placed.withColumns({"block_y": own_block("site_lat"), "block_x": own_block("site_lon")})
    met = looking.join(broadcast_if_small(placed, BROADCAST_BLOCKS), ["size", "block_y", "block_x"])
    return met.withColumn("site_km", planar_km("lat", "lon", "site_lat", "site_lon")).drop("span", "size", "block_y", "block_x")


def promising_sites(squares: DataFrame, sites: DataFrame) -> DataFrame:
    """The ``sites`` that can be the best one, judged by the sums of each square.

    A site saves each incident what it lies nearer than the places so far.  With
    every point of a square up to ``SQUARE_KM`` from its middle, the sums give a
    least and a most for the saving; sites whose most is below the least of
    another one are out.
    """
    middle = {"lat": (F.col("square_y") + 0.5) / SQUARES_PER_DEGREE, "lon": (F.col("square_x") + 0.5) / SQUARES_PER_DEGREE}
    # The squares are few rows, each with many sites to look at, so all cores get some.
    spread = squares.repartition(squares.sparkSession.sparkContext.defaultParallelism)
    points = spread.drop("cell_y", "cell_x").withColumns(middle)
    met = sites_in_reach(points, sites, F.col("most_km") + SQUARE_KM)
    near, far, mean = F.col("site_km") - SQUARE_KM, F.col("site_km") + SQUARE_KM, F.col("km") / F.col("n")
    # Between the least and the most distance in a square, savings are at most on the line between both ends.
    share = (mean - F.col("least_km")) / (F.col("most_km") - F.col("least_km"))
    most = F.when(near >= F.col("most_km"), 0.0).when(near <= F.col("least_km"), mean - near).otherwise(share * (F.col("most_km") - near))
    bounds = met.groupBy(*sites.columns).agg(
        F.sum(F.col("n") * F.greatest(mean - far, F.lit(0.0))).alias("least"), F.sum(F.col("n") * most).alias("most")
    )
    bounds = materialized(bounds)
    least = bounds.agg(F.max("least")).first()[0] or 0.0
    return bounds.where(F.col("most") >= least * (1 - 1e-9)).select(*sites.columns)


def station_site_proposals(incidents: DataFrame, stations: DataFrame, n_sites: int = SITES) -> DataFrame:
    """Sites for further stations, each the one that shortens the mean distance to the nearest place most.

    Places are all stations and the sites proposed before.  A site is the
    middle of a map cell of 1/100 degree that holds an incident; of equally good
    ones, the southernmost, then westernmost.  The columns are ``round``,
    ``site_lat``, ``site_lon``, ``mean_km_before``, ``mean_km_after`` and
    ``n_incidents``, those nearer to the site than to every earlier place.
    Incidents need finite coordinates other than (0, 0); without any, or
    without a station, there are no rows.

    Sites are first compared on sums per square of about 200 m, whose number
    depends on the city and not on the incidents.  Only the few sites that can
    still be the best are then measured against every incident.
    """
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    located_rows = incidents.where(located("lat", "lon") & finite).select("lat", "lon")
    # Stored, as the search for the nearest station costs more than reading three numbers again for every site.
    points = materialized(with_nearest_station(located_rows, stations).select("lat", "lon", F.col("nearest.distance_km").alias("km")))
    points = points.where("km is not null")

    keys = [
        F.floor(F.col(degree) * per_degree).cast("long").alias(name + axis)
        for name, per_degree in (("cell_", CELLS_PER_DEGREE), ("square_", SQUARES_PER_DEGREE))
        for degree, axis in (("lat", "y"), ("lon", "x"))
    ]
    proposed: list[tuple] = []
    for number in range(1, n_sites + 1):
        summed = points.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum("km").alias("km"), F.min("km").alias("least_km"), F.max("km").alias("most_km")
        )
        squares = materialized(summed)
        n, km = squares.agg(F.sum("n"), F.sum("km")).first()
        if not n:
            break
        sites = squares.select("cell_y", "cell_x").distinct().withColumns(
            {"site_lat": (F.col("cell_y") + 0.5) / CELLS_PER_DEGREE, "site_lon": (F.col("cell_x") + 0.5) / CELLS_PER_DEGREE}
        )
        nearer = sites_in_reach(points, promising_sites(squares, sites), F.col("km")).where("site_km < km")
        savings = nearer.groupBy(*sites.columns).agg(F.sum(F.col("km") - F.col("site_km")).alias("saved"), F.count("*").alias("n_nearer"))
        # Where no site brings anybody closer, all are equally good.
        best = savings.orderBy(F.desc("saved"), "cell_y", "cell_x").first() or sites.withColumns(
            {"saved": F.lit(0.0), "n_nearer": F.lit(0)}
        ).orderBy("cell_y", "cell_x").first()
        proposed.append((number, best["site_lat"], best["site_lon"], km / n, (km - best["saved"]) / n, best["n_nearer"]))
        points = points.withColumn("km", F.least("km", planar_km("lat", "lon", F.lit(best["site_lat"]), F.lit(best["site_lon"]))))
    schema = "round int, site_lat double, site_lon double, mean_km_before double, mean_km_after double, n_incidents long"
    return incidents.sparkSession.createDataFrame(proposed, schema)


def _round_sql(number: int) -> str:
    """The best site after ``number - 1`` others, compared over all pairs, and the distances with it."""
    km = q.planar_km("lat", "lon", "site_lat", "site_lon")
    return f"""
s{number} AS (SELECT site_lat, site_lon, avg(km) AS mean_km_before, avg(least(km, {km})) AS mean_km_after, count(*) FILTER ({km} < km) AS n_incidents
       FROM p{number - 1}, c GROUP BY cell_y, cell_x, site_lat, site_lon ORDER BY round(mean_km_after, 12), cell_y, cell_x LIMIT 1),
p{number} AS (SELECT lat, lon, least(km, {km}) AS km FROM p{number - 1}, s{number})"""


STATION_SITE_PROPOSALS_SQL = f"""
WITH i AS (SELECT row_number() OVER () AS id, lat, lon FROM {q.INCIDENTS} x WHERE {q.located()} AND isfinite(lat) AND isfinite(lon)),
p0 AS (SELECT i.lat, i.lon, min({q.planar_km("i.lat", "i.lon", "s.lat", "s.lon")}) AS km FROM i, police_stations s GROUP BY i.id, i.lat, i.lon),
c AS (SELECT DISTINCT floor(lat * 100) AS cell_y, floor(lon * 100) AS cell_x, (cell_y + 0.5) / 100 AS site_lat, (cell_x + 0.5) / 100 AS site_lon FROM i),
{",".join(_round_sql(n) for n in range(1, SITES + 1))}
{" UNION ALL ".join(f"SELECT {n} AS round, * FROM s{n}" for n in range(1, SITES + 1))}
"""
