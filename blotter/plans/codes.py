"""Modus operandi code reports: the code list itself and the codes on incidents.

An incident's ``mocodes`` holds its codes separated by single spaces.  Token
work happens per row with array functions (``split``, ``array_distinct``,
``transform``) and only the resulting (group, token) counts are shuffled, with
map-side partial aggregation.  Lookups against the code list broadcast the
list after a size check.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import code_tokens
from blotter.operators import broadcast_if_small, lookup_codes, top_k_per_group
from blotter.plans import sql_text as q
from blotter.plans.reports import WEAPON_KEYWORDS, parse_code_lines, weapon_code_rows


def mo_codes(code_lines: DataFrame) -> DataFrame:
    """The parsed code list (``code, description``); one row per non-blank line."""
    return parse_code_lines(code_lines)


MO_CODES_SQL = f"SELECT code, description FROM {q.code_list()}"


def weapon_mo_codes(code_lines: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Code-list rows whose description mentions a gun or weapon, ignoring case."""
    return weapon_code_rows(parse_code_lines(code_lines), keywords)


WEAPON_MO_CODES_SQL = f"SELECT code, description FROM {q.weapon_codes()}"


def incident_mo_code_pairs(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """One row per (incident row, code token, code-list row) whose code equals the token.

    Tokens come from splitting at each single space; empty tokens and codes
    missing from the list give no row, and a token written twice or a code
    listed twice gives two rows.
    """
    pairs = lookup_codes(
        incidents.select("incident_id", "mocodes"),
        F.split("mocodes", " "),
        parse_code_lines(code_lines),
        code_col="code",
    )
    return pairs.select("incident_id", F.col("code").alias("mo_code"), "description")


INCIDENT_MO_CODE_PAIRS_SQL = f"""
WITH t AS (SELECT incident_id, unnest(string_split(mocodes, ' ')) AS token FROM {q.INCIDENTS} i)
SELECT t.incident_id, c.code AS mo_code, c.description FROM t JOIN {q.code_list()} c ON t.token = c.code
"""


def mo_code_list_issues(code_lines: DataFrame) -> DataFrame:
    """Codes listed on more than one line, or on a line without a description."""
    codes = parse_code_lines(code_lines)
    per_code = codes.groupBy("code").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("description").isNull()).alias("n_without_description"),
    )
    return per_code.where((F.col("n_lines") > 1) | (F.col("n_without_description") > 0))


MO_CODE_LIST_ISSUES_SQL = f"""
SELECT code, count(*) AS n_lines, CAST(count_if(description IS NULL) AS BIGINT) AS n_without_description
FROM {q.code_list()} GROUP BY code HAVING count(*) > 1 OR count_if(description IS NULL) > 0
"""


def top_mo_codes_per_crime_type(incidents: DataFrame, k: int = 5) -> DataFrame:
    """For each crime code, the ``k`` code tokens used most often with it.

    Every non-empty token counts, whether or not it is in the code list, and a
    token written twice on a row counts twice.  Ties go to the token text.
    """
    tokens = incidents.select("crime_code", F.explode(code_tokens("mocodes")).alias("mo_code"))
    counts = tokens.groupBy("crime_code", "mo_code").agg(F.count("*").alias("n_occurrences"))
    ranked = top_k_per_group(counts, ["crime_code"], [F.desc("n_occurrences"), F.asc("mo_code")], k)
    return ranked.select("crime_code", F.col("rank").cast("int"), "mo_code", "n_occurrences")


TOP_MO_CODES_PER_CRIME_TYPE_SQL = f"""
WITH t AS (SELECT crime_code, unnest({q.tokens()}) AS mo_code FROM {q.INCIDENTS} i),
c AS (SELECT crime_code, mo_code, count(*) AS n_occurrences FROM t GROUP BY crime_code, mo_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY crime_code ORDER BY n_occurrences DESC, mo_code) AS INTEGER) AS rank FROM c)
SELECT crime_code, rank, mo_code, n_occurrences FROM r WHERE rank <= 5
"""


def unknown_mo_codes(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Tokens used on incidents that equal no code of the list, given as text lines."""
    return unlisted_codes(incidents, parse_code_lines(code_lines))


def unlisted_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Tokens used on incidents that equal no ``code`` of ``codes``.

    Each row's distinct tokens are exploded once, carrying how often the token
    occurs on that row, so the same pass gives both all occurrences and the
    number of rows holding the token.  Tokens are counted first, so the known
    ones are dropped from a table with one row per token.
    """
    tokens = incidents.select(code_tokens("mocodes").alias("tokens")).where(F.size("tokens") > 0)
    per_row = tokens.select(
        F.explode(F.array_distinct("tokens")).alias("mo_code"), "tokens"
    ).select(
        "mo_code",
        (F.size("tokens") - F.size(F.array_remove("tokens", F.col("mo_code")))).alias("n_on_row"),
    )
    counts = per_row.groupBy("mo_code").agg(
        F.sum("n_on_row").cast("bigint").alias("n_occurrences"),
        F.count("*").alias("n_incident_rows"),
    )
    return counts.join(broadcast_if_small(codes.select("code")), F.col("mo_code") == F.col("code"), "left_anti")


UNKNOWN_MO_CODES_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {q.tokens()} AS tokens FROM {q.INCIDENTS} i),
t AS (SELECT rid, unnest(tokens) AS mo_code FROM r)
SELECT mo_code, count(*) AS n_occurrences, count(DISTINCT rid) AS n_incident_rows
FROM t WHERE mo_code NOT IN (SELECT code FROM {q.code_list()}) GROUP BY mo_code
"""


def distinct_tokens(incidents: DataFrame) -> DataFrame:
    """Each row's distinct non-empty tokens in ascending text order, as ``items``."""
    return incidents.select(F.array_sort(F.array_distinct(code_tokens("mocodes"))).alias("items"))


def mo_code_cooccurrence(incidents: DataFrame) -> DataFrame:
    """How many incident rows hold each unordered pair of two different tokens.

    Pairs are formed within each row from its sorted distinct tokens: each
    token at position p is paired with the tokens after it (at most
    n(n-1)/2 pairs per row of n tokens).  Both steps are generators over the
    row's own array, so no lambda is evaluated and no rows are joined; the
    pairs are then counted with a partial aggregate.
    """
    items = distinct_tokens(incidents).where(F.size("items") > 1)
    firsts = items.select("items", F.posexplode("items").alias("pos", "code_a"))
    pairs = firsts.select(
        "code_a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("code_b")
    )
    return pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("n_incident_rows"))


MO_CODE_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct({q.tokens()}) AS tokens FROM {q.INCIDENTS} i),
t AS (SELECT rid, unnest(tokens) AS tok FROM r)
SELECT a.tok AS code_a, b.tok AS code_b, count(*) AS n_incident_rows
FROM t a JOIN t b ON a.rid = b.rid AND a.tok < b.tok GROUP BY 1, 2
"""


def frequent_mo_code_sets(
    incidents: DataFrame, min_support: float = 0.01, num_partitions: int | None = None
) -> DataFrame:
    """Every set of tokens found together on at least ``min_support`` of the rows with tokens.

    Runs Spark's parallel FP-growth over each row's distinct tokens.  The
    threshold handed to FP-growth is lowered by a hair so a set exactly at the
    threshold is never lost to rounding; the exact test ``n_rows >=
    min_support * R`` is then applied to the counts.
    """
    baskets = distinct_tokens(incidents).where(F.size("items") > 0)
    n_baskets = baskets.agg(F.count("*").alias("n")).scalar()
    growth = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0)
    if num_partitions:
        growth = growth.setNumPartitions(num_partitions)
    frequent = growth.fit(baskets).freqItemsets
    with_total = frequent.select("items", "freq").withColumn("__total", n_baskets)
    # Exact threshold test in integers: freq / total >= num / den.
    ratio = Fraction(min_support).limit_denominator(1_000_000)
    at_least = F.col("freq") * ratio.denominator >= F.col("__total") * ratio.numerator
    return with_total.where(at_least).select(
        F.array_sort("items").alias("itemset"),
        F.col("freq").cast("bigint").alias("n_rows"),
        (F.col("freq") / F.col("__total")).alias("support"),
    )
