"""Incident profiles: counts, shares, rankings and trends by area, time and crime type.

All reports here aggregate the incident table first (partial aggregation on
the map side, so only one row per group and task is shuffled) and apply
windows, ranks and joins to the aggregated rows only, whose number is bounded
by the number of areas, crime codes and months, not by the incident count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import (
    age_group,
    area_key,
    clock_minutes,
    percentage,
    recorded_age,
    signed_int,
    strict_date,
)
from blotter.operators import materialized, rate_by, top_k_per_group
from blotter.plans import sql_text as q
from blotter.plans.reports import ASSAULT_PHRASE, is_closed

# Report-delay threshold, in days, for a late report.
LATE_REPORT_DAYS = 365


def with_area(incidents: DataFrame, name: str = "area") -> DataFrame:
    """Adds the normalised area key and drops rows without one."""
    return incidents.withColumn(name, area_key("area_name")).where(F.col(name).isNotNull())


def _occurred(incidents: DataFrame, keep_undated: bool = False) -> DataFrame:
    rows = incidents.withColumn("occurred_on", strict_date("date_occ"))
    return rows if keep_undated else rows.where(F.col("occurred_on").isNotNull())


# --------------------------------------------------------------------------
# Counts by area and time
# --------------------------------------------------------------------------

def incidents_by_area_year(incidents: DataFrame) -> DataFrame:
    """Incidents per normalised area and year of a strict occurrence date."""
    rows = _occurred(with_area(incidents))
    return rows.groupBy("area", F.year("occurred_on").cast("int").alias("year")).agg(
        F.count("*").alias("n_incidents")
    )


INCIDENTS_BY_AREA_YEAR_SQL = f"""
SELECT area, year, count(*) AS n_incidents FROM (
  SELECT {q.area_key()} AS area, {q.strict_year()} AS year FROM {q.INCIDENTS} i)
WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY area, year
"""


def monthly_incident_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per crime code and calendar month ('yyyy-MM') of occurrence."""
    # A filter on the date would parse it once more; the count leaves undated rows out as well.
    rows = _occurred(incidents, keep_undated=True).select(
        "crime_code", F.date_format("occurred_on", "yyyy-MM").alias("month")
    )
    counts = rows.groupBy("crime_code", "month").agg(F.count("month").alias("n_incidents"))
    return counts.where(F.col("n_incidents") > 0)


MONTHLY_INCIDENT_COUNTS_SQL = f"""
SELECT crime_code, strftime(d, '%Y-%m') AS month, count(*) AS n_incidents FROM (
  SELECT crime_code, {q.strict_date("date_occ")} AS d FROM {q.INCIDENTS} i)
WHERE d IS NOT NULL GROUP BY crime_code, month
"""


def hour_of_day_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per area and hour of occurrence; invalid times are dropped."""
    rows = with_area(incidents).withColumn("minute", clock_minutes("time_occ")).where(
        F.col("minute").isNotNull()
    )
    return rows.groupBy("area", F.floor(F.col("minute") / 60).cast("int").alias("hour")).agg(
        F.count("*").alias("n_incidents")
    )


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT area, CAST(v // 100 AS INTEGER) AS hour, count(*) AS n_incidents FROM (
  SELECT {q.area_key()} AS area,
         CASE WHEN regexp_full_match(time_occ, '[ \\t\\n\\x0B\\f\\r]*\\d+[ \\t\\n\\x0B\\f\\r]*')
              THEN TRY_CAST({q.strip("time_occ")} AS BIGINT) END AS v
  FROM {q.INCIDENTS} i)
WHERE area IS NOT NULL AND v IS NOT NULL AND v <= 2359 AND v % 100 < 60
GROUP BY area, hour
"""


def day_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per area and day of week of occurrence, 1 = Monday to 7 = Sunday."""
    rows = _occurred(with_area(incidents))
    return rows.groupBy("area", (F.weekday("occurred_on") + 1).cast("int").alias("day_of_week")).agg(
        F.count("*").alias("n_incidents")
    )


DAY_OF_WEEK_PROFILE_SQL = f"""
SELECT area, CAST(isodow(d) AS INTEGER) AS day_of_week, count(*) AS n_incidents FROM (
  SELECT {q.area_key()} AS area, {q.strict_date("date_occ")} AS d FROM {q.INCIDENTS} i)
WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY area, day_of_week
"""


def cumulative_incidents_by_area(incidents: DataFrame) -> DataFrame:
    """Monthly incidents per area with the running total since the area's first month."""
    rows = _occurred(with_area(incidents))
    monthly = rows.groupBy("area", F.date_format("occurred_on", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_incidents")
    )
    running = Window.partitionBy("area").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("running_total", F.sum("n_incidents").over(running))


CUMULATIVE_INCIDENTS_BY_AREA_SQL = f"""
WITH m AS (
  SELECT area, strftime(d, '%Y-%m') AS month, count(*) AS n_incidents FROM (
    SELECT {q.area_key()} AS area, {q.strict_date("date_occ")} AS d FROM {q.INCIDENTS} i)
  WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY area, month)
SELECT area, month, n_incidents,
       CAST(sum(n_incidents) OVER (PARTITION BY area ORDER BY month) AS BIGINT) AS running_total
FROM m
"""


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------

def _ranked_counts(rows: DataFrame, group: str, item: str, k: int, count_name: str) -> DataFrame:
    counts = rows.groupBy(group, item).agg(F.count("*").alias(count_name))
    ranked = top_k_per_group(counts, [group], [F.desc(count_name), F.asc(item)], k)
    return ranked.select(group, F.col("rank").cast("int"), item, count_name)


def top_crime_types_per_area(incidents: DataFrame, k: int = 5) -> DataFrame:
    """For each area, the ``k`` most frequent crime codes, ties by code."""
    return _ranked_counts(with_area(incidents), "area", "crime_code", k, "n_incidents")


TOP_CRIME_TYPES_PER_AREA_SQL = f"""
WITH c AS (
  SELECT area, crime_code, count(*) AS n_incidents FROM (
    SELECT {q.area_key()} AS area, crime_code FROM {q.INCIDENTS} i) WHERE area IS NOT NULL
  GROUP BY area, crime_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY n_incidents DESC, crime_code) AS INTEGER) AS rank FROM c)
SELECT area, rank, crime_code, n_incidents FROM r WHERE rank <= 5
"""


def premise_ranking(incidents: DataFrame, k: int = 3) -> DataFrame:
    """For each area, the ``k`` kinds of place with most incidents; null places ignored."""
    rows = with_area(incidents).where(F.col("premise_desc").isNotNull())
    return _ranked_counts(rows, "area", "premise_desc", k, "n_incidents")


PREMISE_RANKING_SQL = f"""
WITH c AS (
  SELECT area, premise_desc, count(*) AS n_incidents FROM (
    SELECT {q.area_key()} AS area, premise_desc FROM {q.INCIDENTS} i)
  WHERE area IS NOT NULL AND premise_desc IS NOT NULL GROUP BY area, premise_desc),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY n_incidents DESC, premise_desc) AS INTEGER) AS rank FROM c)
SELECT area, rank, premise_desc, n_incidents FROM r WHERE rank <= 3
"""


def area_rank_changes(incidents: DataFrame) -> DataFrame:
    """Areas ranked by incident count each year, with the move since the previous year.

    ``rank_change`` is last year's rank minus this year's (positive means the
    area moved up); null when the area has no row in the previous calendar year.
    """
    counts = incidents_by_area_year(incidents)
    by_year = Window.partitionBy("year").orderBy(F.desc("n_incidents"), F.asc("area"))
    ranked = counts.withColumn("rank", F.row_number().over(by_year).cast("int"))
    by_area = Window.partitionBy("area").orderBy("year")
    prev_year = F.lag("year").over(by_area)
    prev_rank = F.lag("rank").over(by_area)
    change = F.when(prev_year == F.col("year") - 1, prev_rank - F.col("rank"))
    return ranked.select("year", "area", "n_incidents", "rank", change.cast("int").alias("rank_change"))


AREA_RANK_CHANGES_SQL = f"""
WITH c AS ({INCIDENTS_BY_AREA_YEAR_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY n_incidents DESC, area) AS INTEGER) AS rank FROM c)
SELECT a.year, a.area, a.n_incidents, a.rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON a.area = b.area AND b.year = a.year - 1
"""


# --------------------------------------------------------------------------
# Shares and closure rates
# --------------------------------------------------------------------------

def crime_mix_share(incidents: DataFrame) -> DataFrame:
    """Each crime code's share, in percent, of each area's incidents."""
    counts = with_area(incidents).groupBy("area", "crime_code").agg(F.count("*").alias("n_incidents"))
    area_total = F.sum("n_incidents").over(Window.partitionBy("area"))
    return counts.withColumn("share_pct", percentage(F.col("n_incidents"), area_total))


CRIME_MIX_SHARE_SQL = f"""
WITH c AS (
  SELECT area, crime_code, count(*) AS n_incidents FROM (
    SELECT {q.area_key()} AS area, crime_code FROM {q.INCIDENTS} i) WHERE area IS NOT NULL
  GROUP BY area, crime_code)
SELECT area, crime_code, n_incidents,
       CAST(n_incidents AS DOUBLE) / sum(n_incidents) OVER (PARTITION BY area) * 100 AS share_pct
FROM c
"""


def closure_rates_by_area_year(incidents: DataFrame) -> DataFrame:
    """Closed-case counts and percentage for every (area_name as written, year)."""
    from blotter.plans.reports import closure_rates

    return closure_rates(incidents, lenient=False, keep_zero=True).select(
        "area_name", F.col("year").cast("int"), "n_total", "n_closed", "closed_pct"
    )


CLOSURE_RATES_BY_AREA_YEAR_SQL = f"""
SELECT area_name, year, count(*) AS n_total, CAST(count_if(c) AS BIGINT) AS n_closed,
       {q.pct("count_if(c)", "count(*)")} AS closed_pct
FROM (SELECT area_name, {q.strict_year()} AS year, {q.closed()} AS c FROM {q.INCIDENTS} i)
WHERE area_name IS NOT NULL AND year IS NOT NULL GROUP BY area_name, year
"""


def closure_rates_by_crime_type(incidents: DataFrame) -> DataFrame:
    """Closed-case counts and percentage per crime code over all years."""
    return rate_by(
        incidents,
        ["crime_code"],
        is_closed("status_desc"),
        keep_null_keys=True,
        matching="n_closed",
        total="n_total",
        pct="closed_pct",
    ).select("crime_code", "n_total", "n_closed", "closed_pct")


CLOSURE_RATES_BY_CRIME_TYPE_SQL = f"""
SELECT crime_code, count(*) AS n_total, CAST(count_if({q.closed()}) AS BIGINT) AS n_closed,
       {q.pct(f"count_if({q.closed()})", "count(*)")} AS closed_pct
FROM {q.INCIDENTS} i GROUP BY crime_code
"""


def closure_rates_given_crime_mix(incidents: DataFrame) -> DataFrame:
    """Closed cases per area and year against what the area's mix of crimes leads to expect.

    Each incident is expected to be closed as often as incidents of its crime
    code and year are in all areas together.  ``n_expected`` adds this up, and
    ``closed_ratio`` is closed by expected cases: above 1, an area closes more than
    others do with the same crimes.  It is null where nothing is expected.

    Incidents are counted once, per area, year and crime code; the rest works
    on these counts.
    """
    keys = ["area", F.year("occurred_on").alias("year"), "crime_code"]
    counts = _occurred(with_area(incidents)).groupBy(*keys).agg(F.count("*").alias("n"), F.count_if(is_closed("status_desc")).alias("closed"))
    everywhere = Window.partitionBy("year", "crime_code")
    share = F.sum("closed").over(everywhere) / F.sum("n").over(everywhere)
    per_area = counts.withColumn("expected", F.col("n") * share).groupBy("area", "year").agg(
        F.sum("n").alias("n_total"), F.sum("closed").alias("n_closed"), F.sum("expected").alias("n_expected")
    )
    return per_area.withColumn("closed_ratio", F.try_divide("n_closed", "n_expected"))


CLOSURE_RATES_GIVEN_CRIME_MIX_SQL = f"""
WITH r AS (SELECT {q.area_key()} AS area, {q.strict_year()} AS year, crime_code, {q.closed()} AS closed FROM {q.INCIDENTS} i),
k AS (SELECT * FROM r WHERE area IS NOT NULL AND year IS NOT NULL),
e AS (SELECT year, crime_code, avg(CAST(closed AS INTEGER)) AS share FROM k GROUP BY ALL)
SELECT area, year, count(*) AS n_total, CAST(count_if(closed) AS BIGINT) AS n_closed, sum(share) AS n_expected,
       count_if(closed) / NULLIF(sum(share), 0) AS closed_ratio
FROM k JOIN e USING (year, crime_code) GROUP BY area, year
"""


def closure_rate_trend(incidents: DataFrame) -> DataFrame:
    """Closed percentage per normalised area and year, with the change from the year before.

    ``change_pct_points`` is null when the area has no row in the previous
    calendar year.
    """
    rows = _occurred(with_area(incidents)).withColumn("year", F.year("occurred_on").cast("int"))
    # Area and date are non-null here, so the rate needs no null-key filter.
    rates = rate_by(rows, ["area", "year"], is_closed("status_desc"), keep_null_keys=True,
                    matching="n_closed", total="n_total", pct="closed_pct")
    by_area = Window.partitionBy("area").orderBy("year")
    change = F.when(
        F.lag("year").over(by_area) == F.col("year") - 1,
        F.col("closed_pct") - F.lag("closed_pct").over(by_area),
    )
    return rates.select("area", "year", "n_total", "closed_pct", change.alias("change_pct_points"))


CLOSURE_RATE_TREND_SQL = f"""
WITH r AS (
  SELECT area, year, count(*) AS n_total, {q.pct("count_if(c)", "count(*)")} AS closed_pct
  FROM (SELECT {q.area_key()} AS area, {q.strict_year()} AS year, {q.closed()} AS c FROM {q.INCIDENTS} i)
  WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY area, year)
SELECT a.area, a.year, a.n_total, a.closed_pct, a.closed_pct - b.closed_pct AS change_pct_points
FROM r a LEFT JOIN r b ON a.area = b.area AND b.year = a.year - 1
"""


# --------------------------------------------------------------------------
# Victims and weapons
# --------------------------------------------------------------------------

def victim_age_groups_by_year(incidents: DataFrame, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Aggravated-assault victim age groups per year of a strict occurrence date."""
    rows = _occurred(incidents.where(F.col("crime_desc").contains(phrase)))
    return rows.groupBy(
        F.year("occurred_on").cast("int").alias("year"),
        age_group(signed_int("victim_age")).alias("age_group"),
    ).agg(F.count("*").alias("n_victims"))


VICTIM_AGE_GROUPS_BY_YEAR_SQL = f"""
SELECT year, age_group, count(*) AS n_victims FROM (
  SELECT {q.strict_year()} AS year, {q.age_group(q.signed_int("victim_age"))} AS age_group
  FROM {q.INCIDENTS} i WHERE crime_desc LIKE '%AGGRAVATED ASSAULT%')
WHERE year IS NOT NULL GROUP BY year, age_group
"""


def victim_profile_by_crime(incidents: DataFrame) -> DataFrame:
    """Victim sex counts and mean recorded age (1 to 120) per crime code."""
    sex = F.col("victim_sex")
    return incidents.groupBy("crime_code").agg(
        F.count("*").alias("n_incidents"),
        F.count_if(sex == "F").alias("n_female"),
        F.count_if(sex == "M").alias("n_male"),
        F.count_if(sex.isNull() | ~sex.isin("F", "M")).alias("n_other"),
        F.avg(recorded_age("victim_age")).alias("mean_age"),
    )


VICTIM_PROFILE_BY_CRIME_SQL = f"""
SELECT crime_code, count(*) AS n_incidents, CAST(count_if(victim_sex = 'F') AS BIGINT) AS n_female,
       CAST(count_if(victim_sex = 'M') AS BIGINT) AS n_male,
       CAST(count_if(victim_sex IS NULL OR victim_sex NOT IN ('F', 'M')) AS BIGINT) AS n_other,
       avg({q.recorded_age()}) AS mean_age
FROM {q.INCIDENTS} i GROUP BY crime_code
"""


def weapon_usage_by_area(incidents: DataFrame) -> DataFrame:
    """Share of incidents with a recorded weapon, and the most common weapon, per area.

    A weapon is recorded when ``weapon_code`` is non-empty after trimming.  The
    most common ``weapon_desc`` (nulls ignored) is computed by the same
    aggregate with a deterministic ``mode``: ties go to the smallest text.
    """
    has_weapon = F.length(F.btrim("weapon_code", F.lit(" \t\n\r\f\x0b"))) > 0
    out = with_area(incidents).groupBy("area").agg(
        F.count("*").alias("n_incidents"),
        F.count_if(has_weapon).alias("n_with_weapon"),
        F.mode("weapon_desc", deterministic=True).alias("top_weapon_desc"),
    )
    return out.select(
        "area",
        "n_incidents",
        "n_with_weapon",
        percentage("n_with_weapon", "n_incidents").alias("pct_with_weapon"),
        "top_weapon_desc",
    )


WEAPON_USAGE_BY_AREA_SQL = f"""
WITH i AS (SELECT {q.area_key()} AS area, weapon_code, weapon_desc FROM {q.INCIDENTS} x),
a AS (SELECT area, count(*) AS n_incidents,
             CAST(count_if(length({q.strip("weapon_code")}) > 0) AS BIGINT) AS n_with_weapon
      FROM i WHERE area IS NOT NULL GROUP BY area),
w AS (SELECT area, weapon_desc, count(*) AS n FROM i WHERE area IS NOT NULL AND weapon_desc IS NOT NULL
      GROUP BY area, weapon_desc),
t AS (SELECT area, arg_min(weapon_desc, (-n, weapon_desc)) AS top_weapon_desc FROM w GROUP BY area)
SELECT a.area, a.n_incidents, a.n_with_weapon, {q.pct("a.n_with_weapon", "a.n_incidents")} AS pct_with_weapon,
       t.top_weapon_desc
FROM a LEFT JOIN t ON a.area = t.area
"""


# --------------------------------------------------------------------------
# Reporting delay
# --------------------------------------------------------------------------

def report_delays(incidents: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Adds ``occurred_on``, ``reported_on`` and ``delay_days`` (reported minus
    occurred, in days) for rows where both dates are strict; drops the rest.

    With ``keep_undated`` the rest stays, with a null ``delay_days``.
    """
    rows = (
        incidents.withColumn("occurred_on", strict_date("date_occ"))
        .withColumn("reported_on", strict_date("date_reported"))
        .withColumn("delay_days", F.datediff("reported_on", "occurred_on"))
    )
    return rows if keep_undated else rows.where(F.col("delay_days").isNotNull())


def report_delay_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: incidents with both dates, mean and maximum delay, delays over 30 days."""
    # A filter on the delay would parse both dates once more; the aggregates pass over nulls.
    rows = report_delays(with_area(incidents), keep_undated=True)
    delays = rows.groupBy("area").agg(
        F.count("delay_days").alias("n_incidents"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > 30).alias("n_over_30_days"),
    )
    return delays.where(F.col("n_incidents") > 0)


def _delays_sql() -> str:
    return f"""
SELECT *, CAST(reported_on - occurred_on AS INTEGER) AS delay_days FROM (
  SELECT incident_id, {q.area_key()} AS area, {q.strict_date("date_occ")} AS occurred_on,
         {q.strict_date("date_reported")} AS reported_on FROM {q.INCIDENTS} i)
WHERE occurred_on IS NOT NULL AND reported_on IS NOT NULL
"""


REPORT_DELAY_BY_AREA_SQL = f"""
SELECT area, count(*) AS n_incidents, avg(delay_days) AS mean_delay_days,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days, CAST(count_if(delay_days > 30) AS BIGINT) AS n_over_30_days
FROM ({_delays_sql()}) WHERE area IS NOT NULL GROUP BY area
"""


def late_reports(incidents: DataFrame, min_days: int = LATE_REPORT_DAYS) -> DataFrame:
    """Incident rows reported ``min_days`` or more after they occurred."""
    rows = report_delays(incidents).where(F.col("delay_days") >= min_days)
    return rows.select(
        "incident_id",
        area_key("area_name").alias("area"),
        "occurred_on",
        "reported_on",
        F.col("delay_days").cast("int"),
    )


LATE_REPORTS_SQL = f"""
SELECT incident_id, area, occurred_on, reported_on, delay_days FROM ({_delays_sql()}) WHERE delay_days >= 365
"""


# --------------------------------------------------------------------------
# Similarity of crime mixes
# --------------------------------------------------------------------------

def area_crime_mix_similarity(incidents: DataFrame) -> DataFrame:
    """Cosine similarity of the crime-code count vectors of every two areas.

    The vectors are the aggregated (area, crime code) counts, computed in one
    pass and materialised, since the norms and the dot products both read
    them.  Dot products
    come from joining those counts on the crime code, so the join input is
    bounded by areas x codes, not by incidents.  The areas are joined with each
    other for the result's pairs, which include those that share no code and so
    have similarity 0.
    """
    counts = materialized(
        with_area(incidents).groupBy("area", "crime_code").agg(F.count("*").alias("n"))
    )
    norms = counts.groupBy("area").agg(F.sqrt(F.sum(F.col("n").cast("double") * F.col("n"))).alias("norm"))
    a = counts.select(F.col("area").alias("area_a"), "crime_code", F.col("n").alias("n_a"))
    b = counts.select(F.col("area").alias("area_b"), "crime_code", F.col("n").alias("n_b"))
    dots = (
        a.join(b, "crime_code")
        .where(F.col("area_a") < F.col("area_b"))
        .groupBy("area_a", "area_b")
        .agg(F.sum(F.col("n_a").cast("double") * F.col("n_b")).alias("dot"))
    )
    norms_a = norms.select(F.col("area").alias("area_a"), F.col("norm").alias("norm_a"))
    norms_b = norms.select(F.col("area").alias("area_b"), F.col("norm").alias("norm_b"))
    pairs = norms_a.join(norms_b, F.col("area_a") < F.col("area_b"))
    scored = pairs.join(dots, ["area_a", "area_b"], "left")
    cosine = F.coalesce(F.col("dot"), F.lit(0)).cast("double") / (F.col("norm_a") * F.col("norm_b"))
    # Rounding can push the cosine of proportional vectors a hair above 1.
    similarity = F.least(cosine, F.lit(1.0))
    return scored.select("area_a", "area_b", similarity.alias("similarity"))


AREA_CRIME_MIX_SIMILARITY_SQL = f"""
WITH c AS (
  SELECT area, crime_code, count(*) AS n FROM (
    SELECT {q.area_key()} AS area, crime_code FROM {q.INCIDENTS} i) WHERE area IS NOT NULL
  GROUP BY area, crime_code),
nrm AS (SELECT area, sqrt(sum(n * n)) AS norm FROM c GROUP BY area),
d AS (SELECT a.area AS area_a, b.area AS area_b, sum(a.n * b.n) AS dot
      FROM c a JOIN c b ON a.crime_code = b.crime_code AND a.area < b.area GROUP BY 1, 2)
SELECT x.area AS area_a, y.area AS area_b, least(coalesce(d.dot, 0) / (x.norm * y.norm), 1.0) AS similarity
FROM nrm x JOIN nrm y ON x.area < y.area
LEFT JOIN d ON d.area_a = x.area AND d.area_b = y.area
"""


# --------------------------------------------------------------------------
# Places
# --------------------------------------------------------------------------

def closure_rates_by_premise(incidents: DataFrame) -> DataFrame:
    """Closed-case counts and percentage per kind of place; null places ignored."""
    rows = incidents.where(F.col("premise_desc").isNotNull())
    return rate_by(
        rows, ["premise_desc"], is_closed("status_desc"),
        matching="n_closed", total="n_total", pct="closed_pct",
    ).select("premise_desc", "n_total", "n_closed", "closed_pct")


CLOSURE_RATES_BY_PREMISE_SQL = f"""
SELECT premise_desc, count(*) AS n_total, CAST(count_if({q.closed()}) AS BIGINT) AS n_closed,
       {q.pct(f"count_if({q.closed()})", "count(*)")} AS closed_pct
FROM {q.INCIDENTS} i WHERE premise_desc IS NOT NULL GROUP BY premise_desc
"""


def address_key(col: str = "location"):
    """Street address with case ignored and every run of white space made one space."""
    collapsed = F.regexp_replace(F.upper(F.col(col)), r"[ \t\n\x0B\f\r]+", " ")
    key = F.btrim(collapsed, F.lit(" "))
    return F.when(key != "", key)


def repeat_locations(incidents: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` street addresses with the most incidents, ties by address.

    Addresses are compared with case ignored and runs of white space
    collapsed, since the feed pads them with spaces.
    """
    counts = incidents.select(address_key("location").alias("location")).where(
        F.col("location").isNotNull()
    ).groupBy("location").agg(F.count("*").alias("n_incidents"))
    order = [F.desc("n_incidents"), F.asc("location")]
    top = counts.orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "location", "n_incidents")


REPEAT_LOCATIONS_SQL = f"""
WITH c AS (
  SELECT k AS location, count(*) AS n_incidents FROM (
    SELECT NULLIF(trim(regexp_replace(upper(location), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' '), '') AS k
    FROM {q.INCIDENTS} i) WHERE k IS NOT NULL GROUP BY k),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_incidents DESC, location) AS INTEGER) AS rank, * FROM c)
SELECT rank, location, n_incidents FROM r WHERE rank <= 50
"""
