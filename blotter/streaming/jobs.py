"""Incremental ingest and reports over incident files that keep arriving.

Every job reads a landing folder as a Structured Streaming file source and
keeps its progress in a checkpoint folder, which must be on storage shared by
the cluster.  A run processes everything that has arrived and stops
(``trigger(availableNow=True)``); running again later picks up only new files,
so jobs can be stopped and restarted between arrivals without losing or
repeating rows:

* appends go through the file sink, whose commit log makes each batch's files
  visible exactly once;
* running aggregates keep their state in the checkpoint and republish the
  whole (small) result table after each batch; the last two versions are kept,
  so a replayed batch rewrites its own and readers always find a whole one.

Deduplicating a stream keeps a digest of every distinct row as state; for
large inputs configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) before the first run.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions import area_key, strict_date
from blotter.plans.ingest import empty_text_as_null
from blotter.plans.profiles import report_delays
from blotter.plans.quality import line_digest
from blotter.plans.reports import (
    closure_rates,
    incidents_at_stations,
    weapon_incident_flags,
)
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.files import CSV_OPTIONS

LATE_REPORT_DAYS = 365


# --------------------------------------------------------------------------
# Sources and running
# --------------------------------------------------------------------------

def _reader(spark: SparkSession, max_files_per_batch: int | None):
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if max_files_per_batch is not None:
        # Bounds each micro-batch, so a large backlog is worked off in several batches.
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def incident_csv_stream(
    spark: SparkSession, landing: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Headered CSV incident files arriving in ``landing``, with the declared schema."""
    raw = _reader(spark, max_files_per_batch).options(**CSV_OPTIONS).csv(landing)
    return empty_text_as_null(raw)


def incident_parquet_stream(
    spark: SparkSession, landing: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Parquet incident files arriving in ``landing``, with the declared schema."""
    return _reader(spark, max_files_per_batch).parquet(landing)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` run to process all arrived input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows stored at ``table``; none if no run has written there yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def versions(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of the versions kept of a table that a stream republishes, each with its ``version``."""
    return stored_rows(spark, table, StructType([*schema.fields]).add("version", "long"))


def latest_version(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest complete version of a result table that a stream republishes, or the newest one ``before``."""
    kept = versions(spark, table, schema)
    if before is not None:
        kept = kept.where(F.col("version") < before)
    newest = kept.agg(F.max("version").alias("newest")).first()["newest"]
    return kept.where(F.col("version") == F.lit(newest).cast("long")).select(*schema.names)


def publish_version(result: DataFrame, table: str, version: int) -> None:
    """Stores ``result`` as a version of ``table``, in place of the one before the last."""
    # Versions take turns in two folders, so the last one stays whole meanwhile.  A
    # single file appears in one step, so readers never see half a version.
    numbered = result.withColumn("version", F.lit(version).cast("long"))
    numbered.repartition(1).write.mode("overwrite").parquet(f"{table}/turn={version % 2}")


def _publish_each_batch(table: str):
    return lambda batch, batch_id: publish_version(batch, table, batch_id)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def stream_ingest_incidents(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Appends every arriving incident line to the stored table at ``table``, exactly once.

    Returns the stored table as of the end of this run.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    run_until_caught_up(query)
    return stored_rows(stream.sparkSession, table, stream.schema)


def stream_dedupe_incidents(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Stores the first occurrence of each distinct incident line; later repeats are dropped.

    The digests of the lines seen so far are the query's state, kept in the
    checkpoint, so a repeat arriving after a restart is still recognised.
    """
    distinct = stream.withColumn("digest", line_digest()).dropDuplicates(["digest"]).drop("digest")
    return stream_ingest_incidents(distinct, table, checkpoint)


def stream_late_report_alerts(
    stream: DataFrame, table: str, checkpoint: str, min_days: int = LATE_REPORT_DAYS
) -> DataFrame:
    """Appends one alert per arriving row reported ``min_days`` or more after it occurred."""
    alerts = report_delays(stream).where(F.col("delay_days") >= min_days).select(
        "incident_id",
        area_key("area_name").alias("area"),
        "occurred_on",
        "reported_on",
        F.col("delay_days").cast("int"),
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    run_until_caught_up(query)
    return stored_rows(stream.sparkSession, table, alerts.schema)


def _publish_complete(result: DataFrame, table: str, checkpoint: str) -> DataFrame:
    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(table))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return latest_version(result.sparkSession, table, result.schema)


def stream_closure_rates(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keeps closed-case counts and percentages per (area_name, year) up to date.

    The running counts are streaming aggregation state; after each batch the
    full, updated rate table is published as the newest version at ``table``.
    """
    rates = closure_rates(stream, lenient=False, keep_zero=True).select(
        "area_name", F.col("year").cast("int"), "n_total", "n_closed", "closed_pct"
    )
    return _publish_complete(rates, table, checkpoint)


def stream_daily_counts(
    stream: DataFrame, table: str, checkpoint: str, late_limit: str | None = None
) -> DataFrame:
    """Keeps incident counts per area and report day up to date.

    Counts are grouped by one-day windows of the report date.  By default no
    watermark is set: a row for any past day still counts when it arrives
    late, the state holds one entry per (area, day) seen, and the whole table
    is republished after each batch.  With ``late_limit`` (for example
    ``"400 days"``) a watermark bounds the state instead: each (area, day) is
    appended to ``table`` once, when the newest report is more than
    ``late_limit`` past it, and rows arriving later for that day are ignored.
    """
    # The report day as the instant of its UTC midnight: day windows are
    # aligned to UTC, so this keeps each day in its own window whatever the
    # session time zone.
    reported_at = F.timestamp_seconds(F.unix_date(strict_date("date_reported")) * 86400)
    rows = stream.select(
        area_key("area_name").alias("area"), reported_at.alias("reported_at")
    ).where(F.col("area").isNotNull() & F.col("reported_at").isNotNull())
    if late_limit is not None:
        rows = rows.withWatermark("reported_at", late_limit)
    counts = rows.groupBy("area", F.window("reported_at", "1 day").alias("day")).agg(
        F.count("*").alias("n_incidents")
    )
    day_number = F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")
    result = counts.select("area", F.date_from_unix_date(day_number).alias("report_date"), "n_incidents")
    if late_limit is None:
        return _publish_complete(result, table, checkpoint)
    query = (
        result.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    run_until_caught_up(query)
    return stored_rows(stream.sparkSession, table, result.schema)


def stream_weapon_incidents(
    stream: DataFrame,
    stations: DataFrame,
    codes: DataFrame,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Keeps per-division weapon incident counts and mean station distance up to date.

    Each batch goes through the batch report's plan, so code lists of any size
    work.  The running totals are stored below ``checkpoint``; a batch adds its
    own to those of the batch before, so a batch that is run again after a
    failure counts once.
    """
    running = StructType().add("area_name", "string").add("n_incidents", "long").add("sum_distance_km", "double").add("n_measured", "long")
    stored = f"{checkpoint}/running_totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        paired = incidents_at_stations(batch.select("area_name", "lat", "lon", "mocodes"), stations)
        hits = weapon_incident_flags(paired, codes).select(
            "area_name", F.lit(1).cast("long").alias("n_incidents"), F.col("distance_km").alias("sum_distance_km"),
            F.col("distance_km").isNotNull().cast("long").alias("n_measured"),
        )
        before = latest_version(batch.sparkSession, stored, running, before=batch_id)
        sums = (F.sum(name).alias(name) for name in running.names[1:])
        publish_version(hits.unionByName(before).groupBy("area_name").agg(*sums), stored, batch_id)
        totals = latest_version(batch.sparkSession, stored, running, before=batch_id + 1)
        mean = F.try_divide(F.col("sum_distance_km"), F.col("n_measured")).alias("avg_distance_km")
        publish_version(totals.select("area_name", mean, "n_incidents"), table, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    schema = StructType().add("area_name", "string").add("avg_distance_km", "double").add("n_incidents", "long")
    return latest_version(stream.sparkSession, table, schema)


def stream_status_revisions(opened: DataFrame, closed: DataFrame, table: str, checkpoint: str, most_days: int = 60) -> DataFrame:
    """Pairs open reports with the revisions that close them within ``most_days``, as both stream in.

    ``opened`` has ``incident_id`` and ``arrived_on``, ``closed`` also
    ``status_desc``.  Each distinct pair is appended to ``table`` once:
    ``incident_id``, ``opened_on``, ``closed_on``, ``status_desc`` and
    ``days_open``.  Rows may arrive up to a day out of order.  A report is
    forgotten once no revision can pair with it any more, and a revision once
    no earlier report can arrive, so the state holds about ``most_days`` of
    reports however long the streams run.
    """

    def distinct(stream: DataFrame, at: str, *others: str) -> DataFrame:
        rows = stream.select("incident_id", F.timestamp_seconds(F.unix_date("arrived_on") * 86400).alias(at), *others)
        return rows.withWatermark(at, "1 day").dropDuplicates()

    first, then = distinct(opened, "opened_at").alias("first"), distinct(closed, "closed_at", "status_desc").alias("then")
    in_time = F.expr(f"closed_at >= opened_at AND closed_at <= opened_at + INTERVAL {most_days} DAYS")
    pairs = first.join(then, (F.col("first.incident_id") == F.col("then.incident_id")) & in_time)
    day = lambda at: F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
    result = pairs.select(
        "first.incident_id", day(F.col("opened_at")).alias("opened_on"), day(F.col("closed_at")).alias("closed_on"), "status_desc",
        F.floor((F.unix_seconds("closed_at") - F.unix_seconds("opened_at")) / 86400).cast("int").alias("days_open"),
    )
    query = result.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(table)
    run_until_caught_up(query)
    return stored_rows(opened.sparkSession, table, result.schema)
