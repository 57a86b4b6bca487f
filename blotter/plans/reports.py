"""The four headline reports and their variants.

* victim age groups in aggravated assaults (``victim_age_groups``), also with
  the classification as Python code (``victim_age_groups_udf``)
* the three areas with the highest closed-case share per year
  (``top_closure_rates`` and its closed-only and lenient variants)
* income per person by ZIP code (``income_per_capita``), also straight from
  the raw CSV files (``income_per_capita_csv``)
* weapon-related incidents per police division and their mean distance to
  the station (``weapon_mentions_by_station``, ``weapon_incidents_by_station``)

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected.  ``blotter.jobs`` wires them to the tables of a data root.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import (
    age_group,
    contains_any,
    off_null_island,
    parse_currency,
    per_capita,
    planar_km,
    range_label,
    signed_int,
    split_first,
    station_key,
    strict_date,
    token_year,
    upper_key,
)
from blotter.operators import (
    DIMENSION_MAX_ROWS,
    broadcast_if_small,
    fits,
    join_normalized,
    rate_by,
    top_k_per_group,
)
from blotter.plans import sql_text as q
from blotter.schemas import CENSUS_SCHEMA, INCOME_TEXT_SCHEMA
from blotter.sources.files import read_csv

ASSAULT_PHRASE = "AGGRAVATED ASSAULT"
# Statuses that mean the case is still open; matched exactly.
OPEN_STATUSES = ("UNK", "Invest Cont")
WEAPON_KEYWORDS = ("GUN", "WEAPON")


# --------------------------------------------------------------------------
# Victim age groups
# --------------------------------------------------------------------------

def victim_age_groups(incidents: DataFrame, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Aggravated-assault incidents per victim age group, largest group first.

    Keeps rows whose ``crime_desc`` holds ``phrase`` (exact case; null fails),
    reads the age as an optionally signed integer (anything else is unknown)
    and counts rows per group.  Ties are ordered by the group name.
    """
    kept = incidents.where(F.col("crime_desc").contains(phrase))
    grouped = kept.groupBy(age_group(signed_int("victim_age")).alias("age_group"))
    return grouped.agg(F.count("*").alias("n_victims")).orderBy(
        F.desc("n_victims"), F.asc("age_group")
    )


def _age_group_classifier():
    """Builds the Arrow-batched Python age classifier.

    Defined inside a function so the UDF is pickled by value and workers need
    not import this package.
    """
    import pandas as pd

    @F.pandas_udf("string")
    def classify(age: pd.Series) -> pd.Series:
        digits = age.str.extract(r"^[ \t\n\x0B\f\r]*(-?\d+)[ \t\n\x0B\f\r]*$", expand=False)
        value = pd.to_numeric(digits, errors="coerce")
        out = pd.Series("unknown", index=age.index, dtype=object)
        out[value.notna()] = "elderly"
        out[value < 65] = "adults"
        out[value < 25] = "young adults"
        out[value < 18] = "children"
        return out

    return classify


def victim_age_groups_udf(incidents: DataFrame, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """``victim_age_groups`` with the age classification written as Python code.

    The classifier is a pandas UDF: rows reach Python in Arrow batches, not one
    at a time.  The built-in version stays the faster default.
    """
    classify = _age_group_classifier()
    kept = incidents.where(F.col("crime_desc").contains(phrase))
    grouped = kept.groupBy(classify(F.col("victim_age")).alias("age_group"))
    return grouped.agg(F.count("*").alias("n_victims")).orderBy(
        F.desc("n_victims"), F.asc("age_group")
    )


VICTIM_AGE_GROUPS_SQL = f"""
SELECT {q.age_group(q.signed_int("victim_age"))} AS age_group, count(*) AS n_victims
FROM {q.INCIDENTS} i
WHERE crime_desc LIKE '%AGGRAVATED ASSAULT%'
GROUP BY 1
ORDER BY n_victims DESC, age_group
"""


# --------------------------------------------------------------------------
# Closure rates
# --------------------------------------------------------------------------

def is_closed(status: Column | str = "status_desc", null_is_closed: bool = False) -> Column:
    """A case is closed unless its status is one of the open statuses.

    A null status is open (but counted in totals) unless ``null_is_closed``.
    """
    status = F.col(status) if isinstance(status, str) else status
    known_closed = ~status.isin(*OPEN_STATUSES)
    if null_is_closed:
        return status.isNull() | known_closed
    return status.isNotNull() & known_closed


def closure_rates(
    incidents: DataFrame,
    lenient: bool = False,
    keep_zero: bool = True,
) -> DataFrame:
    """Closed-case counts and percentage per (area_name, year).

    Strict rules: the year comes from a strict date, rows with a null area
    are dropped and a null status is open.  Lenient rules: the year is the
    date's third token, a null area is a group of its own and a null status is
    closed.  Columns: ``area_name, year, n_total, n_closed, closed_pct``.
    """
    year = token_year("date_occ") if lenient else F.year(strict_date("date_occ"))
    rows = incidents.select(
        "area_name",
        year.alias("year"),
        is_closed("status_desc", null_is_closed=lenient).alias("closed"),
    ).where(F.col("year").isNotNull())
    if not lenient:
        rows = rows.where(F.col("area_name").isNotNull())
    # Null keys are already dropped (or kept on purpose), so no second filter.
    return rate_by(
        rows,
        ["area_name", "year"],
        F.col("closed"),
        keep_zero=keep_zero,
        keep_null_keys=True,
        matching="n_closed",
        total="n_total",
        pct="closed_pct",
    ).select("area_name", "year", "n_total", "n_closed", "closed_pct")


def _rank_areas(rates: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        rates, ["year"], [F.desc("closed_pct"), F.asc_nulls_first("area_name")], k
    )
    return ranked.select(
        F.col("year").cast("int"), "area_name", "closed_pct", F.col("rank").cast("int")
    ).orderBy("year", "rank")


def top_closure_rates(incidents: DataFrame, k: int = 3) -> DataFrame:
    """For each year, the ``k`` areas with the highest closed percentage.

    Areas with no closed case that year are ranked too, at 0%.  Ties go to the
    area name in ascending order; ranks are 1..k with no gaps.
    """
    return _rank_areas(closure_rates(incidents, keep_zero=True), k)


def top_closure_rates_lenient(incidents: DataFrame, k: int = 3) -> DataFrame:
    """``top_closure_rates`` under lenient rules.

    The year is the third token of the date text (no calendar check), a
    missing status counts as closed, a missing area is its own group (ranked
    first among ties) and groups with no closed case are left out.
    """
    return _rank_areas(closure_rates(incidents, lenient=True, keep_zero=False), k)


# The closed-only ranking, written as a chain of SQL common table expressions.
TOP_CLOSURE_RATES_CLOSED_ONLY_SPARK_SQL = """
WITH dated AS (
    SELECT area_name,
           year(to_date(CASE WHEN date_occ RLIKE '^[0-9][0-9]/[0-9][0-9]/[0-9]{{4}} [0-9][0-9]:[0-9][0-9]:[0-9][0-9] (AM|PM)$'
                             THEN try_to_timestamp(date_occ, 'MM/dd/yyyy hh:mm:ss a') END)) AS year,
           status_desc
    FROM {incidents}
    WHERE area_name IS NOT NULL
),
counted AS (
    SELECT area_name, year,
           count(*) AS n_total,
           count_if(status_desc IS NOT NULL AND status_desc NOT IN ('UNK', 'Invest Cont')) AS n_closed
    FROM dated
    WHERE year IS NOT NULL
    GROUP BY area_name, year
    HAVING n_closed > 0
),
ranked AS (
    SELECT year, area_name, try_divide(CAST(n_closed AS DOUBLE), n_total) * 100 AS closed_pct,
           row_number() OVER (PARTITION BY year ORDER BY try_divide(CAST(n_closed AS DOUBLE), n_total) DESC,
                                                         area_name ASC) AS rank
    FROM counted
)
SELECT CAST(year AS INT) AS year, area_name, closed_pct, CAST(rank AS INT) AS rank
FROM ranked
WHERE rank <= {k}
ORDER BY year, rank
"""


def top_closure_rates_closed_only(incidents: DataFrame, k: int = 3) -> DataFrame:
    """For each year, the ``k`` areas with the highest closed percentage among
    areas with at least one closed case, written in Spark SQL.

    The incidents are bound as a DataFrame parameter, so no session-wide view
    name is created.
    """
    spark = incidents.sparkSession
    return spark.sql(
        TOP_CLOSURE_RATES_CLOSED_ONLY_SPARK_SQL.replace("{k}", str(int(k))),
        incidents=incidents,
    )


def _top_closure_sql(lenient: bool, keep_zero: bool) -> str:
    year = q.token_year() if lenient else q.strict_year()
    closed = "(status_desc IS NULL OR status_desc NOT IN ('UNK', 'Invest Cont'))" if lenient else q.closed()
    area_filter = "" if lenient else "AND area_name IS NOT NULL"
    having = "" if keep_zero else "HAVING count_if(closed) > 0"
    return f"""
WITH r AS (
    SELECT area_name, {year} AS year, {closed} AS closed FROM {q.INCIDENTS} i
), g AS (
    SELECT area_name, year, {q.pct("count_if(closed)", "count(*)")} AS closed_pct
    FROM r WHERE year IS NOT NULL {area_filter}
    GROUP BY area_name, year {having}
), k AS (
    SELECT year, area_name, closed_pct,
           CAST(row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name ASC NULLS FIRST) AS INTEGER) AS rank
    FROM g
)
SELECT CAST(year AS INTEGER) AS year, area_name, closed_pct, rank FROM k WHERE rank <= 3 ORDER BY year, rank
"""


TOP_CLOSURE_RATES_SQL = _top_closure_sql(lenient=False, keep_zero=True)
TOP_CLOSURE_RATES_CLOSED_ONLY_SQL = _top_closure_sql(lenient=False, keep_zero=False)
TOP_CLOSURE_RATES_LENIENT_SQL = _top_closure_sql(lenient=True, keep_zero=False)


# --------------------------------------------------------------------------
# Income per person
# --------------------------------------------------------------------------

def income_per_capita(income_raw: DataFrame, census: DataFrame) -> DataFrame:
    """Estimated income per person for each ZIP code found in both tables.

    The income is the currency text parsed to a number; the estimate is
    ``income * total_households / total_population``, null when any part is
    null or the population is 0.  ZIPs match as text, so leading zeros count,
    and a ZIP repeated in either table gives one row per pair.  All rows,
    ascending, nulls first.
    """
    income = income_raw.select("zip_code", parse_currency("income_text").alias("median_income"))
    return income_per_capita_parsed(income, census)


def income_per_capita_parsed(income: DataFrame, census: DataFrame) -> DataFrame:
    """``income_per_capita`` from an income table whose ``median_income`` is already a number."""
    income = income.select("zip_code", F.col("median_income").alias("income"))
    joined = income.join(
        census.select("zip_code", "total_households", "total_population"), "zip_code", "inner"
    )
    return joined.select(
        "zip_code",
        per_capita("income", "total_households", "total_population").alias("income_per_capita"),
    ).orderBy(F.asc_nulls_first("income_per_capita"))


def income_per_capita_csv(spark: SparkSession, income_path: str, census_path: str) -> DataFrame:
    """``income_per_capita`` straight from the raw headered CSV files.

    Both files are read with declared schemas bound by position; the income
    column is read as text and parsed like the stored table's.
    """
    income_raw = read_csv(spark, income_path, INCOME_TEXT_SCHEMA)
    census = read_csv(spark, census_path, CENSUS_SCHEMA)
    return income_per_capita(income_raw, census)


INCOME_PER_CAPITA_SQL = f"""
SELECT i.zip_code,
       CASE WHEN c.total_population <> 0
            THEN {q.parse_currency("i.income_text")} * c.total_households / CAST(c.total_population AS DOUBLE)
       END AS income_per_capita
FROM income_2015_zip i JOIN census_2010_zip c ON i.zip_code = c.zip_code
ORDER BY income_per_capita ASC NULLS FIRST
"""


# Income-per-person bands: upper bounds (exclusive) and labels; null is 'unknown'.
INCOME_BAND_BOUNDS = (20_000, 40_000, 80_000)
INCOME_BAND_LABELS = ("under 20k", "20k-40k", "40k-80k", "80k and over")


def income_per_capita_bands(income_raw: DataFrame, census: DataFrame) -> DataFrame:
    """Rows of the income-per-person report counted by income band."""
    return income_bands(income_per_capita(income_raw, census))


def income_bands(rows: DataFrame) -> DataFrame:
    """The rows of an income-per-person report counted by income band."""
    band = range_label("income_per_capita", INCOME_BAND_BOUNDS, INCOME_BAND_LABELS, "unknown")
    return rows.groupBy(band.alias("band")).agg(F.count("*").alias("n_rows"))


INCOME_PER_CAPITA_BANDS_SQL = f"""
SELECT CASE WHEN v IS NULL THEN 'unknown' WHEN v < 20000 THEN 'under 20k' WHEN v < 40000 THEN '20k-40k'
            WHEN v < 80000 THEN '40k-80k' ELSE '80k and over' END AS band, count(*) AS n_rows
FROM (SELECT income_per_capita AS v FROM ({INCOME_PER_CAPITA_SQL})) GROUP BY 1
"""


# --------------------------------------------------------------------------
# Weapon-related incidents by police division
# --------------------------------------------------------------------------

def parse_code_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The modus operandi code list from its text lines: ``code, description``.

    Each line is stripped of white space at both ends; blank lines are
    skipped; the rest splits at its first space.  A code listed twice gives
    two rows.
    """
    parts = split_first(value)
    codes = lines.select(
        parts.getField("code").alias("code"), parts.getField("description").alias("description")
    )
    return codes.where(F.col("code").isNotNull())


def weapon_code_rows(codes: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Rows of the code list whose description mentions any keyword, ignoring case."""
    return codes.where(contains_any("description", keywords))


def incidents_at_stations(
    incidents: DataFrame,
    stations: DataFrame,
    cos_of_degrees: bool = False,
    key_name: str = "area_name",
) -> DataFrame:
    """Incidents paired with the station of their recorded area, with the distance.

    Drops the (0, 0) location mark under SQL null logic, then joins the
    upper-cased, untrimmed area name to the station key (upper-cased division
    with the feed's aliases).  The station table is broadcast when small, so
    the incident table is not shuffled.  Adds ``station_id``, the station
    position ``slat, slon`` and ``distance_km``.
    """
    located = incidents.where(off_null_island("lat", "lon"))
    dim = stations.select(
        "division", "station_id", F.col("lat").alias("slat"), F.col("lon").alias("slon")
    )
    joined = join_normalized(
        located, dim, upper_key("area_name"), station_key("division"), key_name=key_name
    ).drop("division")
    return joined.withColumn(
        "distance_km", planar_km("lat", "lon", "slat", "slon", cos_of_degrees=cos_of_degrees)
    )


def _top_divisions(per_key: DataFrame, count_col: str, n: int) -> DataFrame:
    return per_key.orderBy(F.desc(count_col), F.asc("area_name")).limit(n)


def weapon_mentions_by_station(
    incidents: DataFrame,
    stations: DataFrame,
    codes: DataFrame,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
    n: int = 21,
    max_codes: int = DIMENSION_MAX_ROWS,
) -> DataFrame:
    """Per division, weapon-related code mentions and their mean station distance.

    Every (incident, code token, code-list row) whose code's description
    mentions a keyword is a mention, so an incident with two weapon codes
    counts twice, and the distance uses the cosine of the latitude's degree
    number taken as radians.  Keeps the ``n`` divisions with most mentions.

    Each incident's code tokens are exploded and looked up in the weapon code
    counts (code, number of code-list rows) with a broadcast hash join, so
    the incident rows are never shuffled before the final per-division
    aggregate, which is combined map-side.
    """
    weapon_rows = weapon_code_rows(codes, keywords)
    paired = incidents_at_stations(
        incidents.select("area_name", "lat", "lon", "mocodes"), stations, cos_of_degrees=True
    )
    counts = weapon_rows.groupBy("code").agg(F.count("*").alias("n_rows"))
    tokens = paired.withColumn("__token", F.explode(F.split("mocodes", " ")))
    matched = tokens.join(
        broadcast_if_small(counts, max_codes, bounded_by=codes),
        tokens["__token"] == counts["code"],
        "inner",
    )
    per_key = matched.groupBy("area_name").agg(
        F.sum("n_rows").alias("n_mentions"),
        F.sum(F.col("n_rows") * F.col("distance_km")).alias("__weighted"),
        F.sum(F.when(F.col("distance_km").isNotNull(), F.col("n_rows"))).alias("__measured"),
    )
    per_key = per_key.select(
        "area_name",
        F.try_divide(F.col("__weighted"), F.col("__measured")).alias("avg_distance_km"),
        "n_mentions",
    )
    return _top_divisions(per_key, "n_mentions", n)


def weapon_incident_flags(
    paired: DataFrame,
    codes: DataFrame,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
    max_codes: int = DIMENSION_MAX_ROWS,
) -> DataFrame:
    """Keeps rows that hold at least one weapon code among their ``mocodes`` tokens.

    The distinct weapon codes are inlined as one array, so each row is tested
    in place with ``arrays_overlap``; a row counts once however many weapon
    codes it holds.  When the code set is too large to inline, rows are tagged
    with an id, exploded, joined to the codes and de-duplicated on the id.
    """
    weapon = weapon_code_rows(codes, keywords).select("code").distinct()
    # The code list bounds the weapon code set; checking it needs no aggregation.
    if fits(codes, max_codes):
        weapon_codes = weapon.select(F.collect_list("code")).scalar()
        return paired.where(F.arrays_overlap(F.split("mocodes", " "), weapon_codes))
    tagged = paired.withColumn("__row", F.monotonically_increasing_id())
    exploded = tagged.withColumn("__token", F.explode(F.split("mocodes", " ")))
    hits = exploded.join(weapon, exploded["__token"] == weapon["code"], "left_semi")
    return hits.dropDuplicates(["__row"]).drop("__row", "__token")


def weapon_incidents_by_station(
    incidents: DataFrame,
    stations: DataFrame,
    codes: DataFrame,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
    n: int = 21,
) -> DataFrame:
    """Per division, incidents with a weapon-related code and their mean station distance.

    Each (incident, station) pair counts once, and the distance takes the
    cosine of the station latitude in degrees, as documented for the report.
    Keeps the ``n`` divisions with most incidents.
    """
    paired = incidents_at_stations(
        incidents.select("area_name", "lat", "lon", "mocodes"), stations, cos_of_degrees=False
    )
    hits = weapon_incident_flags(paired, codes, keywords)
    per_key = hits.groupBy("area_name").agg(
        F.avg("distance_km").alias("avg_distance_km"), F.count("*").alias("n_incidents")
    )
    return _top_divisions(per_key, "n_incidents", n)


def _weapon_sql(per_incident: bool) -> str:
    dist = q.planar_km("i.lat", "i.lon", "s.lat", "s.lon", cos_of_degrees=not per_incident)
    paired = f"""
    SELECT i.*, s.skey AS key, {dist} AS d
    FROM {q.INCIDENTS} i JOIN {q.stations()} s ON upper(i.area_name) = s.skey
    WHERE {q.off_null_island("i.lat", "i.lon")}
    """
    if per_incident:
        return f"""
WITH p AS ({paired}), w AS (SELECT DISTINCT code FROM {q.weapon_codes()})
SELECT key AS area_name, avg(d) AS avg_distance_km, count(*) AS n_incidents
FROM p WHERE len(list_intersect(string_split(mocodes, ' '), (SELECT list(code) FROM w))) > 0
GROUP BY key ORDER BY n_incidents DESC, area_name LIMIT 21
"""
    return f"""
WITH p AS ({paired}), t AS (SELECT key, d, unnest(string_split(mocodes, ' ')) AS token FROM p)
SELECT t.key AS area_name, avg(t.d) AS avg_distance_km, count(*) AS n_mentions
FROM t JOIN {q.weapon_codes()} w ON t.token = w.code
GROUP BY t.key ORDER BY n_mentions DESC, area_name LIMIT 21
"""


WEAPON_MENTIONS_BY_STATION_SQL = _weapon_sql(per_incident=False)
WEAPON_INCIDENTS_BY_STATION_SQL = _weapon_sql(per_incident=True)
