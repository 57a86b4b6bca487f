"""Data-quality reports and cleaning jobs for the incident feed and its lookup tables.

Row-level checks run in one pass as column expressions.  Duplicate detection
uses Spark's hash aggregate with map-side combining, so a line repeated many
times collapses inside each task before anything is shuffled.  Jobs that
produce tables write them once and return the stored result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from blotter.functions import (
    area_key,
    clock_minutes,
    code_tokens,
    contains_any,
    off_null_island,
    recorded_age,
    signed_int,
    station_key,
    strict_date,
    strip,
    token_year,
    upper_key,
)
from blotter.operators import missing_value_counts
from blotter.plans import sql_text as q
from blotter.plans.reports import is_closed
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.files import table_path, write_table

# Status descriptions the feed defines; anything else is unknown.
KNOWN_STATUSES = ("Invest Cont", "Adult Arrest", "Adult Other", "Juv Arrest", "Juv Other", "UNK")
MATCH_KEYWORDS = ("GUN", "WEAPON")
PREVIEW_ROWS = 5


# --------------------------------------------------------------------------
# Simple row selections
# --------------------------------------------------------------------------

def incidents_off_null_island(incidents: DataFrame) -> DataFrame:
    """Incident rows without the (0, 0) unknown-location mark, all columns unchanged."""
    return incidents.where(off_null_island("lat", "lon"))


INCIDENTS_OFF_NULL_ISLAND_SQL = f"SELECT * FROM {q.INCIDENTS} i WHERE {q.off_null_island()}"


def incidents_matching_keywords(incidents: DataFrame, keywords=MATCH_KEYWORDS) -> DataFrame:
    """Incidents whose crime description holds any keyword, ignoring case."""
    return incidents.where(contains_any("crime_desc", keywords)).select("incident_id", "crime_desc")


INCIDENTS_MATCHING_KEYWORDS_SQL = f"""
SELECT incident_id, crime_desc FROM {q.INCIDENTS} i
WHERE upper(crime_desc) LIKE '%GUN%' OR upper(crime_desc) LIKE '%WEAPON%'
"""


def preview_rows(incidents: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """A handful of incident rows to check a load by eye; which rows is left open."""
    return incidents.limit(n)


def date_parse_check(incidents: DataFrame) -> DataFrame:
    """Rows whose strict and lenient occurrence years differ (a null and a value differ)."""
    rows = incidents.select(
        "incident_id",
        "date_occ",
        F.year(strict_date("date_occ")).cast("int").alias("strict_year"),
        token_year("date_occ").alias("token_year"),
    )
    return rows.where(~F.col("strict_year").eqNullSafe(F.col("token_year")))


DATE_PARSE_CHECK_SQL = f"""
SELECT * FROM (SELECT incident_id, date_occ, {q.strict_year()} AS strict_year, {q.token_year()} AS token_year
               FROM {q.INCIDENTS} i)
WHERE strict_year IS DISTINCT FROM token_year
"""


# --------------------------------------------------------------------------
# Duplicates
# --------------------------------------------------------------------------

def dedupe_incidents(incidents: DataFrame) -> DataFrame:
    """One row per distinct incident line over all columns (nulls equal, exact text).

    Identical lines are combined map-side, so a line repeated very often never
    lands whole in one task.
    """
    return incidents.dropDuplicates()


def line_columns() -> list[Column]:
    """All incident columns, with values that count as equal made the same."""
    # Adding 0.0 turns -0.0 into 0.0.
    return [(F.col(c) + F.lit(0.0)).alias(c) if c in ("lat", "lon") else F.col(c) for c in INCIDENT_COLUMNS]


def line_digest() -> Column:
    """A digest of all incident columns; lines have the same one only if they are equal."""
    return F.sha2(F.to_json(F.struct(*line_columns())), 256)


def line_hashes() -> list[Column]:
    """Two 64-bit hashes of all incident columns, which together tell lines apart."""
    # Hashing passes over nulls, so a number with one bit per null column goes first.
    nulls = reduce(Column.__add__, (F.when(F.col(c).isNull(), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, c in enumerate(INCIDENT_COLUMNS)))
    return [F.xxhash64(F.lit(start), nulls, *line_columns()).alias(f"hash_{start}") for start in (1, 2)]


DEDUPE_INCIDENTS_SQL = f"SELECT DISTINCT * FROM {q.INCIDENTS} i"


def conflicting_incident_ids(incidents: DataFrame) -> DataFrame:
    """Report numbers that occur with differing content.

    Lines are counted per number and hash of their content, then per number.
    Only numbers and hashes cross the shuffle, combined map-side.
    """
    versions = incidents.groupBy("incident_id", *line_hashes()).agg(F.count("*").alias("n"))
    per_id = versions.groupBy("incident_id").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"))
    return per_id.where(F.col("n_versions") > 1)


CONFLICTING_INCIDENT_IDS_SQL = f"""
WITH v AS (SELECT incident_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM {q.INCIDENTS} i) GROUP BY incident_id),
r AS (SELECT incident_id, count(*) AS n_rows FROM {q.INCIDENTS} i GROUP BY incident_id)
SELECT r.incident_id, r.n_rows, v.n_versions FROM r JOIN v ON r.incident_id = v.incident_id WHERE v.n_versions > 1
"""


def area_name_variants(incidents: DataFrame) -> DataFrame:
    """Area names written in more than one way, one row per raw spelling."""
    spellings = (
        incidents.where(F.col("area_name").isNotNull())
        .groupBy(F.upper(strip("area_name")).alias("area_key"), F.col("area_name").alias("variant"))
        .agg(F.count("*").alias("n_rows"))
    )
    n_variants = spellings.groupBy("area_key").agg(F.count("*").alias("n_variants"))
    return spellings.join(n_variants.where(F.col("n_variants") > 1), "area_key", "left_semi")


AREA_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT upper({q.strip("area_name")}) AS area_key, area_name AS variant, count(*) AS n_rows
           FROM {q.INCIDENTS} i WHERE area_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE area_key IN (SELECT area_key FROM s GROUP BY area_key HAVING count(*) > 1)
"""


# --------------------------------------------------------------------------
# Coverage between tables
# --------------------------------------------------------------------------

def station_coverage(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incident areas no station matches, and stations no incident matches.

    Both sides are reduced to their distinct keys (with row counts on the
    incident side) before a full outer join, so the join handles a few dozen
    rows whatever the incident volume.
    """
    inc = (
        incidents.where(F.col("area_name").isNotNull())
        .groupBy(upper_key("area_name").alias("area_key"))
        .agg(F.count("*").alias("n_incident_rows"))
    )
    sta = stations.select(station_key("division").alias("area_key")).distinct().withColumn(
        "has_station", F.lit(True)
    )
    both = inc.join(sta, "area_key", "full_outer")
    side = F.when(F.col("has_station").isNull(), "no_station").when(
        F.col("n_incident_rows").isNull(), "no_incidents"
    )
    return both.select(
        "area_key", side.alias("side"), F.coalesce("n_incident_rows", F.lit(0)).alias("n_incident_rows")
    ).where(F.col("side").isNotNull())


STATION_COVERAGE_SQL = f"""
WITH i AS (SELECT upper(area_name) AS k, count(*) AS n FROM {q.INCIDENTS} x WHERE area_name IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT skey AS k FROM {q.stations()})
SELECT k AS area_key, 'no_station' AS side, n AS n_incident_rows FROM i WHERE k NOT IN (SELECT k FROM s)
UNION ALL
SELECT k, 'no_incidents', 0 FROM s WHERE k NOT IN (SELECT k FROM i)
"""


def census_income_coverage(census: DataFrame, income: DataFrame) -> DataFrame:
    """ZIP codes present in exactly one of the census and income tables."""
    c = census.select("zip_code").distinct().withColumn("in_census", F.lit(True))
    i = income.select("zip_code").distinct().withColumn("in_income", F.lit(True))
    both = c.join(i, "zip_code", "full_outer").select(
        "zip_code",
        F.coalesce("in_census", F.lit(False)).alias("in_census"),
        F.coalesce("in_income", F.lit(False)).alias("in_income"),
    )
    return both.where(F.col("in_census") != F.col("in_income"))


CENSUS_INCOME_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT zip_code FROM census_2010_zip), i AS (SELECT DISTINCT zip_code FROM income_2015_zip)
SELECT coalesce(c.zip_code, i.zip_code) AS zip_code, c.zip_code IS NOT NULL AS in_census,
       i.zip_code IS NOT NULL AS in_income
FROM c FULL OUTER JOIN i ON c.zip_code = i.zip_code
WHERE c.zip_code IS NULL OR i.zip_code IS NULL
"""


def census_consistency_check(census: DataFrame) -> DataFrame:
    """Census rows whose counts disagree, one row per (census row, failed check).

    * ``sex_sum``: population null, or males + females differ from it
    * ``household_size``: population / households differs from the average
      household size by more than 0.01 (households above 0, population known)
    * ``median_age``: people live there but the median age is null or NaN
    """
    pop, hh = F.col("total_population"), F.col("total_households")
    checks = [
        ("sex_sum", pop.isNull() | ((F.col("total_males") + F.col("total_females")) != pop)),
        (
            "household_size",
            (hh > 0) & pop.isNotNull()
            & (F.abs(pop.cast("double") / hh - F.col("avg_household_size")) > 0.01),
        ),
        ("median_age", (pop > 0) & (F.col("median_age").isNull() | F.isnan("median_age"))),
    ]
    return census.select("zip_code", F.explode(failed_checks(checks)).alias("check_name"))


CENSUS_CONSISTENCY_CHECK_SQL = """
SELECT zip_code, 'sex_sum' AS check_name FROM census_2010_zip
WHERE total_population IS NULL OR total_males + total_females <> total_population
UNION ALL
SELECT zip_code, 'household_size' FROM census_2010_zip
WHERE total_households > 0 AND total_population IS NOT NULL
  AND abs(CAST(total_population AS DOUBLE) / total_households - avg_household_size) > 0.01
UNION ALL
SELECT zip_code, 'median_age' FROM census_2010_zip
WHERE total_population > 0 AND (median_age IS NULL OR isnan(median_age))
"""


# --------------------------------------------------------------------------
# Validation, quarantine and standardisation
# --------------------------------------------------------------------------

def failed_checks(checks: list[tuple[str, Column]]) -> Column:
    """Names of the checks whose condition is true, as an array (empty when none).

    Built by concatenating one-element or empty arrays rather than filtering
    with a lambda, so the checks stay in generated code.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in checks])


def incident_checks(
    occurred: Column | None = None, reported: Column | None = None
) -> list[tuple[str, Column]]:
    """Row-level validity checks of an incident line, as (name, failing condition).

    ``occurred`` and ``reported`` may name columns that already hold the
    strict dates, so each date is parsed once.
    """
    occurred = strict_date("date_occ") if occurred is None else occurred
    reported = strict_date("date_reported") if reported is None else reported
    age_text = strip("victim_age")
    age = signed_int("victim_age")
    lat, lon = F.col("lat"), F.col("lon")
    return [
        ("bad_date_occ", occurred.isNull()),
        ("bad_date_reported", reported.isNull()),
        ("occ_after_report", occurred.isNotNull() & reported.isNotNull() & (occurred > reported)),
        ("missing_area", area_key("area_name").isNull()),
        ("bad_age", (age_text != "") & (age.isNull() | (age < 0))),
        ("null_island", (lat == 0) & (lon == 0)),
        ("missing_coordinates", lat.isNull() | lon.isNull()),
        ("unknown_status", F.col("status_desc").isNull() | ~F.col("status_desc").isin(*KNOWN_STATUSES)),
    ]


def quarantine_invalid_incidents(incidents: DataFrame, out_root: str) -> DataFrame:
    """Splits incident rows into a clean table and a quarantine table, in one pass.

    Every row gets the array of checks it fails and is written once, into the
    folder ``validated/outcome=clean`` or ``validated/outcome=quarantined``
    under ``out_root`` (one table split by outcome).  Quarantined rows keep
    their columns unchanged plus ``failed_checks``.  Returns one row per
    (quarantined row, failed check): ``incident_id, check_name``, read back
    from the stored quarantine table.
    """
    dated = incidents.withColumn("__occ", strict_date("date_occ")).withColumn(
        "__rep", strict_date("date_reported")
    )
    checks = incident_checks(F.col("__occ"), F.col("__rep"))
    checked = dated.withColumn("failed_checks", failed_checks(checks)).drop("__occ", "__rep")
    outcome = F.when(F.size("failed_checks") == 0, "clean").otherwise("quarantined")
    write_table(checked.withColumn("outcome", outcome), out_root, "validated", partition_by=["outcome"])
    quarantined = quarantine_table(incidents.sparkSession, out_root)
    return quarantined.select("incident_id", F.explode("failed_checks").alias("check_name"))


VALIDATED_SCHEMA = StructType([*INCIDENT_SCHEMA.fields]).add("failed_checks", ArrayType(StringType())).add("outcome", "string")


def clean_table(spark, out_root: str) -> DataFrame:
    """The clean rows written by ``quarantine_invalid_incidents``, with their incident columns."""
    stored = spark.read.schema(VALIDATED_SCHEMA).parquet(table_path(out_root, "validated"))
    return stored.where(F.col("outcome") == "clean").select(*INCIDENT_COLUMNS)


def quarantine_table(spark, out_root: str) -> DataFrame:
    """The quarantined rows written by ``quarantine_invalid_incidents``, with ``failed_checks``."""
    stored = spark.read.schema(VALIDATED_SCHEMA).parquet(table_path(out_root, "validated"))
    return stored.where(F.col("outcome") == "quarantined").select(*INCIDENT_COLUMNS, "failed_checks")


def _checks_sql() -> str:
    occ, rep = q.strict_date("date_occ"), q.strict_date("date_reported")
    age = q.signed_int("victim_age")
    conds = [
        ("bad_date_occ", f"{occ} IS NULL"),
        ("bad_date_reported", f"{rep} IS NULL"),
        ("occ_after_report", f"{occ} IS NOT NULL AND {rep} IS NOT NULL AND {occ} > {rep}"),
        ("missing_area", f"{q.area_key()} IS NULL"),
        ("bad_age", f"{q.strip('victim_age')} <> '' AND ({age} IS NULL OR {age} < 0)"),
        ("null_island", "lat = 0 AND lon = 0"),
        ("missing_coordinates", "lat IS NULL OR lon IS NULL"),
        ("unknown_status", "status_desc IS NULL OR status_desc NOT IN "
                           "('Invest Cont', 'Adult Arrest', 'Adult Other', 'Juv Arrest', 'Juv Other', 'UNK')"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT incident_id, '{name}' AS check_name FROM {q.INCIDENTS} i WHERE coalesce({cond}, false)"
        for name, cond in conds
    )


QUARANTINE_INVALID_INCIDENTS_SQL = _checks_sql()


def standardized(incidents: DataFrame) -> DataFrame:
    """Typed, cleaned incident columns (see ``standardize_incidents``)."""
    unknown_place = (F.col("lat") == 0) & (F.col("lon") == 0)
    return incidents.select(
        "incident_id",
        strict_date("date_occ").alias("occurred_on"),
        strict_date("date_reported").alias("reported_on"),
        clock_minutes("time_occ").alias("occ_minute"),
        area_key("area_name").alias("area"),
        "crime_code",
        recorded_age("victim_age").alias("victim_age"),
        is_closed("status_desc").alias("closed"),
        code_tokens("mocodes").alias("mo_codes"),
        F.when(unknown_place, None).otherwise(F.col("lat")).alias("lat"),
        F.when(unknown_place, None).otherwise(F.col("lon")).alias("lon"),
    )


def standardize_incidents(incidents: DataFrame, out_root: str) -> DataFrame:
    """Writes the typed, cleaned incident table and returns it as stored.

    Columns: real dates (null unless strict), minutes of day, normalised area,
    integer age (1 to 120, else null), closed flag, code array (empty pieces
    dropped, order kept) and coordinates with the (0, 0) mark turned to nulls.
    """
    return write_table(standardized(incidents), out_root, "standardized_incidents")


STANDARDIZE_INCIDENTS_SQL = f"""
SELECT incident_id, {q.strict_date("date_occ")} AS occurred_on, {q.strict_date("date_reported")} AS reported_on,
       CASE WHEN regexp_full_match(time_occ, '[ \\t\\n\\x0B\\f\\r]*\\d+[ \\t\\n\\x0B\\f\\r]*')
             AND TRY_CAST({q.strip("time_occ")} AS BIGINT) <= 2359
             AND TRY_CAST({q.strip("time_occ")} AS BIGINT) % 100 < 60
            THEN CAST(TRY_CAST({q.strip("time_occ")} AS BIGINT) // 100 * 60
                      + TRY_CAST({q.strip("time_occ")} AS BIGINT) % 100 AS INTEGER) END AS occ_minute,
       {q.area_key()} AS area, crime_code, {q.recorded_age()} AS victim_age,
       coalesce({q.closed()}, false) AS closed,
       {q.tokens()} AS mo_codes,
       CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lat END AS lat,
       CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lon END AS lon
FROM {q.INCIDENTS} i
"""


# --------------------------------------------------------------------------
# Table audit
# --------------------------------------------------------------------------

def audit_table(name: str, table: DataFrame) -> DataFrame:
    """Row count and missing values of one table, from a single aggregate.

    One row per column with at least one missing value; a table with none
    gives one row with a null ``column_name`` and ``n_missing`` 0.
    """
    counts = missing_value_counts(table)
    missing = F.filter("columns", lambda c: c["n_missing"] > 0)
    none_missing = F.array(
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(0).cast("bigint").alias("n_missing"))
    )
    entries = F.when(F.size(missing) > 0, missing).otherwise(none_missing)
    return counts.select(
        F.lit(name).alias("table_name"), "n_rows", F.inline(entries), F.lit(None).cast("string").alias("error")
    )


def audit_tables(spark, root: str, names) -> DataFrame:
    """Audits each stored table under ``root``; an unreadable table gives an error row.

    Tables are read one by one, so a missing or damaged table is reported
    (with its error message) and the audit goes on with the rest.  The result
    is one DataFrame: ``table_name, n_rows, column_name, n_missing, error``.
    """
    rows = []
    for name in names:
        try:
            # At most one row per column; reading them here also finds damaged files.
            rows += map(tuple, audit_table(name, spark.read.parquet(table_path(root, name))).collect())
        except Exception as exc:  # any failure to read is reported, not raised
            rows.append((name, None, None, None, f"{type(exc).__name__}: {exc}".strip()))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


AUDIT_SCHEMA = "table_name string, n_rows bigint, column_name string, n_missing bigint, error string"
