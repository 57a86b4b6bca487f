"""Weeks in which an area reports clearly more incidents than before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import strict_date
from blotter.plans import sql_text as q
from blotter.plans.profiles import with_area

WEEKS_BEFORE, LEAST_INCIDENTS, DEVIATIONS = 8, 5, 3


def weekly_spike_alerts(incidents: DataFrame) -> DataFrame:
    """Area and week with at least 5 reports and more than three deviations above the eight weeks before.

    The columns are ``area``, ``week_start`` (a Monday), ``n_incidents`` and
    ``mean_before``, the mean of the eight weeks just before; the deviation is
    that of a Poisson count, the root of the mean.  Weeks without reports count
    as zero, and an area's first eight weeks give no alert.
    """
    reported = with_area(incidents).select("area", strict_date("date_reported").alias("day")).where("day is not null")
    weeks = reported.groupBy("area", F.to_date(F.date_trunc("week", "day")).alias("week_start")).agg(F.count("*").alias("n_incidents"))
    # A window over days sees the weeks before by date, so weeks without a row add nothing to the sum.
    in_order = Window.partitionBy("area").orderBy(F.unix_date("week_start"))
    before = F.sum("n_incidents").over(in_order.rangeBetween(-7 * WEEKS_BEFORE, -7))
    first = F.min("week_start").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    judged = weeks.withColumns({"mean_before": F.coalesce(before, F.lit(0)) / F.lit(float(WEEKS_BEFORE)), "first": first})
    spike = F.col("n_incidents") > F.col("mean_before") + DEVIATIONS * F.sqrt("mean_before")
    old_enough = F.date_diff("week_start", "first") >= 7 * WEEKS_BEFORE
    return judged.where(old_enough & spike & (F.col("n_incidents") >= LEAST_INCIDENTS)).select("area", "week_start", "n_incidents", "mean_before")


WEEKLY_SPIKE_ALERTS_SQL = f"""
WITH r AS (SELECT {q.area_key()} AS area, {q.strict_date("date_reported")} AS d FROM {q.INCIDENTS} i),
c AS (SELECT area, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS n FROM r
      WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
cal AS (SELECT area, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM c GROUP BY area),
w AS (SELECT cal.area, cal.week_start, coalesce(n, 0) AS n_incidents FROM cal LEFT JOIN c USING (area, week_start)),
m AS (SELECT *, avg(n_incidents) OVER p AS mean_before, count(*) OVER p AS weeks FROM w
      WINDOW p AS (PARTITION BY area ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT area, week_start, n_incidents, mean_before FROM m
WHERE weeks = 8 AND n_incidents >= 5 AND n_incidents > mean_before + 3 * sqrt(mean_before)
"""
