"""Models over the incident feed: clustering, classification, imputation and forecasting.

Fitting uses Spark ML, which trains on the distributed data (k-means|| and
Lloyd iterations, logistic regression by L-BFGS over partition gradients).
Training inputs are persisted for the iterations and released afterwards.
The forecast works on monthly counts per area, a table bounded by areas x
months, with plain aggregates.
"""

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import (
    area_key,
    clock_minutes,
    code_tokens,
    located,
    recorded_age,
    strict_date,
    strip,
)
from blotter.operators import broadcast_if_small, materialized
from blotter.plans.reports import is_closed

SEED = 42
# Reports on or after this date are scored; earlier ones train the model.
SCORING_START = "2024-01-01"
HOTSPOT_CLUSTERS = 20
FORECAST_MONTHS = 6


# --------------------------------------------------------------------------
# Geographic clusters
# --------------------------------------------------------------------------

def kmeans_incident_hotspots(incidents: DataFrame, k: int = HOTSPOT_CLUSTERS, seed: int = SEED) -> DataFrame:
    """Groups located incidents into ``k`` geographic clusters with k-means.

    Returns one row per cluster: ``cluster_id, center_lat, center_lon,
    n_incidents``.  Centres come from the fitted model (k rows); sizes count
    the assignment of every located incident.
    """
    points = incidents.where(located("lat", "lon")).select("lat", "lon")
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features").fit(features)
    finally:
        features.unpersist()
    sizes = model.transform(features).groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count("*").alias("n_incidents")
    )
    centres = incidents.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_lat double, center_lon double",
    )
    return centres.join(sizes, "cluster_id", "left").select(
        "cluster_id", "center_lat", "center_lon", F.coalesce("n_incidents", F.lit(0)).alias("n_incidents")
    )


# --------------------------------------------------------------------------
# Classifiers trained on older reports, scored on recent ones
# --------------------------------------------------------------------------

CATEGORICAL_FEATURES = ("area", "crime_code", "premise_code", "victim_sex", "victim_descent", "part")
NUMERIC_FEATURES = ("age", "age_missing", "hour", "delay_days", "n_codes", "has_cross_street")


def report_features(incidents: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Model features of each incident row, with the report date and id kept.

    Categorical columns stay text (indexed later); numeric ones are filled so
    no row is dropped.  Columns named in ``exclude`` are left out.
    """
    age = recorded_age("victim_age")
    minute = clock_minutes("time_occ")
    occurred, reported = strict_date("date_occ"), strict_date("date_reported")
    cols: dict[str, Column] = {
        "area": F.coalesce(area_key("area_name"), F.lit("?")),
        "crime_code": F.coalesce(F.col("crime_code"), F.lit("?")),
        "premise_code": F.coalesce(F.col("premise_code"), F.lit("?")),
        "victim_sex": F.coalesce(F.col("victim_sex"), F.lit("?")),
        "victim_descent": F.coalesce(F.col("victim_descent"), F.lit("?")),
        "part": F.coalesce(F.col("part_1_2").cast("string"), F.lit("?")),
        "age": F.coalesce(age, F.lit(0)).cast("double"),
        "age_missing": age.isNull().cast("double"),
        "hour": F.coalesce(F.floor(minute / 60), F.lit(-1)).cast("double"),
        "delay_days": F.coalesce(F.datediff(reported, occurred), F.lit(0)).cast("double"),
        "n_codes": F.size(code_tokens("mocodes")).cast("double"),
        "has_cross_street": F.col("cross_street").isNotNull().cast("double"),
    }
    kept = {k: v for k, v in cols.items() if k not in exclude}
    return incidents.select(
        "incident_id", reported.alias("reported_on"), *[v.alias(k) for k, v in kept.items()], "__label"
    )


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + numeric, outputCol="features"
    )
    model = LogisticRegression(labelCol="__label", featuresCol="features", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(
    incidents: DataFrame,
    label: Column,
    output: str,
    exclude: tuple[str, ...] = (),
    with_label: bool = False,
) -> DataFrame:
    """Trains on rows reported before ``SCORING_START`` and scores the rest.

    Rows need a strict report date.  Returns ``incident_id`` and the predicted
    probability of the positive class under the name ``output``; one row per
    scoring row, repeated rows included.  ``with_label`` also returns the
    true label as ``label``, for evaluation.
    """
    rows = report_features(incidents.withColumn("__label", label.cast("double")), exclude)
    rows = rows.where(F.col("reported_on").isNotNull())
    cutoff = F.lit(SCORING_START).cast("date")
    train = rows.where(F.col("reported_on") < cutoff).persist(StorageLevel.MEMORY_AND_DISK)
    categorical = [c for c in CATEGORICAL_FEATURES if c not in exclude]
    numeric = [c for c in NUMERIC_FEATURES if c not in exclude]
    try:
        model = _classifier(categorical, numeric).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(rows.where(F.col("reported_on") >= cutoff))
    extra = [F.col("__label").alias("label")] if with_label else []
    return scored.select("incident_id", vector_to_array("probability")[1].alias(output), *extra)


def closure_prediction(incidents: DataFrame) -> DataFrame:
    """Probability that a recent report's case gets closed, learned from older reports.

    No feature is derived from the status columns.
    """
    return train_and_score(incidents, is_closed("status_desc"), "p_closed")


def weapon_involvement_prediction(incidents: DataFrame) -> DataFrame:
    """Probability that a recent report involves a weapon, learned from older reports.

    The label is a non-empty ``weapon_code``; neither weapon column is a feature.
    """
    return train_and_score(incidents, weapon_label(), "p_weapon")


def weapon_label() -> Column:
    """True when a weapon is recorded: ``weapon_code`` non-empty after trimming."""
    return F.coalesce(F.length(strip("weapon_code")) > 0, F.lit(False))


# --------------------------------------------------------------------------
# Victim age imputation
# --------------------------------------------------------------------------

# Peer groups for age estimates, most specific first: the rollup of these keys.
AGE_GROUP_KEYS = ("crime_code", "victim_sex", "victim_descent")
AGE_GROUP_LEVELS = ("crime_sex_descent", "crime_sex", "crime")
QUANTILE_ACCURACY = 10_000


def victim_age_imputation(incidents: DataFrame, min_support: int = 100) -> DataFrame:
    """Estimates the victim age where it is 0, missing or invalid.

    The estimate is the median recorded age (1 to 120) of the most specific
    peer group with at least ``min_support`` recorded ages: same crime code,
    victim sex and descent; else same crime code and sex; else same crime
    code; else all incidents.  All levels come from one ``rollup`` aggregate
    of mergeable quantile summaries (``percentile_approx``), materialised
    because it is small and read four times; each level is joined back with a
    size-checked broadcast.  Returns every incident row: ``incident_id,
    victim_age`` (the text as recorded), ``age`` (recorded or estimated) and
    ``age_source`` ('recorded', a group level, or 'overall').
    """
    rows = incidents.select(
        "incident_id", *AGE_GROUP_KEYS, "victim_age", recorded_age("victim_age").alias("recorded"),
    )
    known = rows.where(F.col("recorded").isNotNull())
    summary = materialized(
        known.rollup(*AGE_GROUP_KEYS).agg(
            F.percentile_approx("recorded", 0.5, QUANTILE_ACCURACY).alias("median"),
            F.count("*").alias("n"),
            F.grouping_id().alias("level"),
        )
    )
    estimate, source = F.col("recorded"), F.when(F.col("recorded").isNotNull(), F.lit("recorded"))
    for depth, name in enumerate(AGE_GROUP_LEVELS):
        keys = list(AGE_GROUP_KEYS[: len(AGE_GROUP_KEYS) - depth])
        # grouping_id has one bit per rolled-up key, lowest bit for the last key.
        medians = summary.where((F.col("level") == (1 << depth) - 1) & (F.col("n") >= min_support)).select(
            *[F.col(k).alias(f"__{k}") for k in keys], F.col("median").alias(f"m_{name}")
        )
        # Null-safe keys: a missing sex or descent is a peer group of its own.
        on = [rows[k].eqNullSafe(medians[f"__{k}"]) for k in keys]
        rows = rows.join(broadcast_if_small(medians), on, "left").drop(*[f"__{k}" for k in keys])
        source = source.when(F.col(f"m_{name}").isNotNull() & estimate.isNull(), F.lit(name))
        estimate = F.coalesce(estimate, F.col(f"m_{name}"))
    overall = summary.where(F.col("level") == (1 << len(AGE_GROUP_KEYS)) - 1).select("median").scalar()
    source = source.otherwise(F.lit("overall"))
    estimate = F.coalesce(estimate, overall)
    return rows.select("incident_id", "victim_age", estimate.cast("int").alias("age"), source.alias("age_source"))


# --------------------------------------------------------------------------
# Monthly volume forecast
# --------------------------------------------------------------------------

# Months after which a count weighs half as much, in an area's level and in the yearly rhythm.
LEVEL_HALF_LIFE, RHYTHM_HALF_LIFE = 12, 24


def monthly_area_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per area and month of a strict occurrence date, as ``month_start`` dates.

    Lines that occurred after their own report are mistyped and left out.
    """
    mistyped = F.coalesce(strict_date("date_occ") > strict_date("date_reported"), F.lit(False))
    rows = incidents.where(~mistyped).select(
        area_key("area_name").alias("area"), F.trunc(strict_date("date_occ"), "month").alias("month_start")
    ).where(F.col("area").isNotNull() & F.col("month_start").isNotNull())
    return rows.groupBy("area", "month_start").agg(F.count("*").alias("n"))


def incident_volume_forecast(incidents: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast of monthly incidents per area for the ``horizon`` months after the data ends.

    The data ends at the last month with any incident; that month is usually
    incomplete (late reports are still missing), so nothing is learned from it.
    All months before it count, recent ones more.  The yearly rhythm is how
    far each calendar month lies above or below the mean of the twelve months
    around it, over all areas; months without a whole year around them, and
    all months of shorter data, are taken as average.  An area's level is its
    mean monthly count without that rhythm, from its first month on; an area seen
    only in the last month keeps that month's count.  Returns ``area, month
    ('yyyy-MM'), forecast_incidents``.
    """
    counts = materialized(monthly_area_counts(incidents))
    last = F.lit(counts.agg(F.max("month_start")).first()[0])
    areas = counts.groupBy("area").agg(
        F.min("month_start").alias("first_month"), F.sum(F.when(F.col("month_start") == last, F.col("n"))).alias("final")
    )
    month_by_month = F.sequence("first_month", F.add_months(last, -1), F.expr("INTERVAL 1 MONTH"))
    calendar = areas.where(F.col("first_month") < last).select("area", F.explode(month_by_month).alias("month_start"))
    past = calendar.join(counts, ["area", "month_start"], "left").select(
        "area", F.month("month_start").alias("of_year"), "month_start", F.coalesce("n", F.lit(0)).alias("n"),
        F.months_between(last, "month_start").alias("age"),
    )

    def weight(half_life: int) -> Column:
        return F.pow(F.lit(0.5), F.col("age") / half_life)

    year_around = Window.partitionBy("area").orderBy("month_start").rowsBetween(-6, 5)
    around = past.withColumns({"mean": F.avg("n").over(year_around), "months": F.count("*").over(year_around)}).where("months = 12")
    rhythm = around.groupBy("of_year").agg(
        F.try_divide(F.sum(F.col("n") * weight(RHYTHM_HALF_LIFE)), F.sum(F.col("mean") * weight(RHYTHM_HALF_LIFE))).alias("factor")
    )
    rhythm = F.broadcast(materialized(rhythm))  # twelve rows
    factor = F.coalesce("factor", F.lit(1.0))
    levels = past.join(rhythm, "of_year", "left").groupBy("area").agg(
        F.try_divide(F.sum(F.col("n") * weight(LEVEL_HALF_LIFE)), F.sum(factor * weight(LEVEL_HALF_LIFE))).alias("level")
    )
    ahead = areas.join(levels, "area", "left").select(
        "area", "level", "final", F.explode(F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: F.add_months(last, h))).alias("month_start")
    )
    return ahead.withColumn("of_year", F.month("month_start")).join(rhythm, "of_year", "left").select(
        "area",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        F.coalesce(F.col("level") * factor, F.col("final"), F.lit(0)).cast("double").alias("forecast_incidents"),
    )
