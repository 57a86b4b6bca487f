"""CSV, text and Parquet input and output.

Paths are any Hadoop-compatible URI (local, HDFS, object stores).  CSV is read
with a declared schema that binds columns by position, never by inference:
empty or unparsable fields become null, short rows are padded with nulls.
A doubled quote inside a quoted field is read as one quote (``escape='"'``),
so fields holding both quotes and commas survive a round trip.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's CSV writer trims white space around values unless told not to; the
# feed pads values with spaces, so both directions keep them.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(root: str, name: str) -> str:
    """Folder of the stored table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """Reads headered CSV files with a declared schema bound by position."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes headered CSV for ``read_csv``, replacing ``path``.

    Values come back unchanged unless they hold a line break, which ends the row.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Reads text files as one row per line in a ``value`` column."""
    return spark.read.text(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stores ``df`` as table ``name`` under ``root``, replacing any earlier version.

    Returns the stored table read back, so later steps read the written files
    instead of recomputing the plan.  With ``partition_by`` the table is split
    into one folder per value; a null value gets its own folder.  Types are those
    of ``df``, also for an empty table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = table_path(root, name)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
