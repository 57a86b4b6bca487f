"""Allow and block lists for URLs, matched by a sorted sweep.

A rule names a host and the start of a path, such as ``example.net/en/``, and
covers the host with all its subdomains.  Written with the host's labels
reversed (``net.example./en/``), everything a rule covers on one host lies in
one interval of keys, and the intervals of two rules are nested or apart.  A
URL is looked up once on its own host and once on each parent domain.

Rules and lookups are sorted together over all partitions.  At every key the
last rule seen so far brings the stack of rules around it; the innermost one
that still covers the key is the answer.  Partitions take over the stack that
was open at the end of the partitions before them, so no host, however large,
has to fit into one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import ascii_lower
from blotter.operators.lookup import materialized

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The text from the host's end to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def reversed_host(host: Column, labels: Column | None = None) -> Column:
    """``www.example.net`` as ``net.example.www.``; with ``labels``, only so many from the right."""
    parts = F.reverse(F.split(host, r"\."))
    if labels is not None:
        parts = F.slice(parts, 1, labels)
    return F.when(host == "", "").otherwise(F.concat(F.array_join(parts, "."), F.lit(".")))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules that cover it, outermost first, itself last."""
    host = ascii_lower(F.substring_index("rule", "/", 1))
    keyed = (
        rules.where(F.col("rule").isNotNull())
        .select("rule", "verdict", host.alias("host"))
        .withColumn("path", F.expr("substring(rule, length(host) + 1)"))
        .groupBy(F.concat(reversed_host(F.col("host")), "path").alias("key"))
        .agg(F.max(F.struct("verdict", "rule")).alias("of"))
    )
    entry = F.struct(F.length("key").alias("length"), "key", "of.rule", "of.verdict")
    outer = keyed.select(F.col("key").alias("outer"), entry.alias("entry"))
    starts = F.transform(F.sequence(F.lit(0), F.length("key")), lambda n: F.left(F.col("key"), n))
    return (
        keyed.select("key", F.explode(starts).alias("outer"))
        .join(outer, "outer")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("entry")).alias("stack"))
    )


def apply_url_rules(
    urls: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """One row per row of ``urls``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` (host and path, as ``example.net/en/``)
    and ``verdict``.  The longest rule that covers the URL wins, and among
    equally long ones the one with the longer host.  A rule listed with several
    verdicts takes the last in alphabetical order, so ``block`` beats
    ``allow``.  Without a rule, ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path.  Repeated
    rows stay, an empty table gives an empty result, and other columns of
    ``urls`` are ignored.
    """
    pages = urls.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    levels = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    lookups = (
        pages.select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(levels))
        .select(F.concat(reversed_host(F.col("host"), F.col("labels")), "path").alias("key"), "host", "path")
    )
    openings = _rule_stacks(rules).select("key", F.lit("").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    events = materialized(
        openings.unionByName(lookups, allowMissingColumns=True)
        .repartitionByRange("key", "host", F.col("path").asc_nulls_first())
        .withColumn("part", F.spark_partition_id())
    )
    # One row per partition: what was open when it ended, and so when the next ones began.
    carried = (
        events.groupBy("part")
        .agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("open"))
        .withColumn("open", F.last("open", True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    )
    order = Window.partitionBy("part").orderBy("key", "host", F.col("path").asc_nulls_first())
    stack = F.coalesce(F.last("stack", True).over(order.rowsBetween(Window.unboundedPreceding, 0)), "open")
    covering = F.filter("active", lambda r: F.startswith(F.col("key"), r["key"]))
    found = (
        events.join(F.broadcast(carried), "part")
        .withColumn("active", stack)
        .where(F.col("path").isNotNull())
        .withColumn("inner", F.get(F.reverse(covering), F.lit(0)))
        .where(F.col("inner").isNotNull())
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("inner.rule"), F.length(F.substring_index("inner.rule", "/", 1)), "inner.rule", "inner.verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
