"""How the values of one extract differ from those of the next."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import percentage
from blotter.operators.lookup import materialized
from blotter.plans import sql_text as q

# Columns that hold codes and labels rather than free text, numbers or dates.
CODED_COLUMNS = (
    "area_code", "area_name", "part_1_2", "crime_code", "crime_desc", "victim_sex", "victim_descent",
    "premise_code", "premise_desc", "weapon_code", "weapon_desc", "status", "status_desc",
)


def extract_drift(earlier: DataFrame, later: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """How often each value of ``columns`` occurs in two extracts, to spot what appears, vanishes or shifts.

    One row per ``column_name`` and ``value`` (as text, exactly as written,
    null being a value too): ``n_earlier``, ``n_later`` and their percentages
    of each extract's rows, null for an empty extract.  Each extract is read
    once; tasks count their values before anything is shuffled.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    rows = earlier.select(F.lit(False).alias("is_later"), values.alias("values")).unionByName(later.select(F.lit(True).alias("is_later"), values.alias("values")))
    counts = rows.select("is_later", F.inline("values")).groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_later")).alias("n_earlier"), F.count_if("is_later").alias("n_later")
    )
    counts = materialized(counts)
    # Every column's counts add up to the rows of the extracts.
    totals = counts.groupBy("column_name").agg(F.sum("n_earlier").alias("all_earlier"), F.sum("n_later").alias("all_later"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "n_earlier", "n_later",
        percentage("n_earlier", "all_earlier").alias("pct_earlier"), percentage("n_later", "all_later").alias("pct_later"),
    )


def _drift_sql() -> str:
    def side(table: str, columns: Sequence[str]) -> str:
        return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}" for c in columns)

    return f"""
WITH e AS (SELECT column_name, value, count(*) AS n FROM ({side("crime_2010_2019", CODED_COLUMNS)}) GROUP BY ALL),
l AS (SELECT column_name, value, count(*) AS n FROM ({side("crime_2020_2025", CODED_COLUMNS)}) GROUP BY ALL)
SELECT coalesce(e.column_name, l.column_name) AS column_name, coalesce(e.value, l.value) AS value,
       coalesce(e.n, 0) AS n_earlier, coalesce(l.n, 0) AS n_later,
       {q.pct("coalesce(e.n, 0)", "(SELECT count(*) FROM crime_2010_2019)")} AS pct_earlier,
       {q.pct("coalesce(l.n, 0)", "(SELECT count(*) FROM crime_2020_2025)")} AS pct_later
FROM e FULL JOIN l ON e.column_name = l.column_name AND e.value IS NOT DISTINCT FROM l.value
"""


EXTRACT_DRIFT_SQL = _drift_sql()
