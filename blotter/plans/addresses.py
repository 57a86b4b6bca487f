"""Street addresses that are probably one place written differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import materialized
from blotter.plans import sql_text as q
from blotter.plans.profiles import address_key

PIECE_CHARS, LEAST_SIMILARITY = 3, 0.75
# Addresses with more pieces hold a note besides the street, and houses with more pieces are no numbers.
STREET_PIECES, NUMBER_PIECES = 32, 5


def pieces_of(address: Column) -> Column:
    """The distinct runs of three characters; a shorter address is its own only piece."""
    last = F.greatest(F.length(address) - (PIECE_CHARS - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(address, at, F.lit(PIECE_CHARS))))


def as_number(piece: Column) -> Column:
    """The code points of up to three characters in one number, which is compared faster than text."""
    points = [F.ascii(F.substring(piece, at, 1)).cast("long") for at in (1, 2, 3)]
    return points[0] * (1 << 42) + points[1] * (1 << 21) + points[2]


def split_addresses(incidents: DataFrame) -> DataFrame:
    """Every address with its number of incidents, split at the first space into ``house`` and ``street``.

    ``own`` are the pieces that the address has besides the ``n_house`` ones of
    its house number.  The piece that reaches from the number into the street is
    written without its digit.  So a street has the same ``own`` pieces at nearly
    every house number, and they and ``n_house`` alone decide how similar two
    addresses of one house number are.
    """
    address = F.coalesce(address_key("location"), F.lit(""))
    counts = incidents.where("location is not null").groupBy(address.alias("address")).agg(F.count("*").alias("n"))
    # A shorter address is its own only piece, which no other one has.
    split = counts.where(F.length("address") >= PIECE_CHARS).withColumn("house", F.substring_index("address", " ", 1))
    split = split.withColumns({"pieces": pieces_of(F.col("address")), "of_house": pieces_of(F.concat("house", F.lit(" ")))})
    joint = F.concat(F.substring("house", -1, 1), F.lit(" "))
    own = F.transform(F.array_except("pieces", "of_house"), lambda p: F.when(p.startswith(joint), F.substring(p, 2, 2)).otherwise(p))
    n_house = F.size(F.array_intersect("pieces", "of_house"))
    street = F.expr("substring(address, length(house) + 1)")
    return split.select("address", "n", "house", street.alias("street"), F.size("of_house").alias("house_size"), n_house.alias("n_house"), F.size("pieces").alias("size"), F.array_join(own, "\n").alias("own"))


def similar_streets(streets: DataFrame, least: float) -> DataFrame:
    """Pairs ``id_a``, ``id_b`` of ``streets`` that make addresses of one house number similar, with their ``similarity``.

    Not all streets are compared.  Two sets of pieces this similar must share
    one of their rarest: with the pieces in order of how many streets have them,
    one of the first ``size - ceil(least * size) + 1``.  Only streets that meet
    in such a piece are candidates, and a pair counts at the first piece it meets
    in.  The pieces of the house number come last in that order, as one.
    """
    single = streets.select("id", F.explode("pieces").alias("piece"))
    spread = single.groupBy("piece").agg(F.count("*").alias("n_streets"))
    # All tables here grow with the streets, so none is sent whole to every task.
    ranked = single.join(spread.hint("merge"), "piece").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n_streets", "piece"))).alias("ranked"))
    # The slack keeps products that are whole numbers from being rounded up.
    n_rarest = (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int")
    in_order = F.concat(F.coalesce("ranked.piece", F.array().cast("array<long>")), F.array(F.lit(-1).cast("long")))
    keyed = materialized(streets.join(ranked.hint("merge"), "id", "left").withColumn("rarest", F.slice(in_order, F.lit(1), n_rarest)).drop("ranked"))

    def side(name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("id", "street", "n_house", "size", "pieces", "rarest")]
        return keyed.select("home", "house_size", F.explode("rarest").alias("piece"), *columns)

    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    # Shorter addresses at house numbers are compared for all house numbers at once.
    here = (F.col("home") == "") | (F.col("house_size") > NUMBER_PIECES) | (larger > STREET_PIECES)
    met_first = F.col("piece") == F.array_intersect("rarest_a", "rarest_b")[0]
    pairs = side("a").join(side("b").hint("merge"), ["home", "house_size", "piece"])
    pairs = pairs.where((F.col("street_a") < F.col("street_b")) & here & (smaller >= larger * least - 1e-9)).where(met_first)
    shared = F.least("n_house_a", "n_house_b") + F.size(F.array_intersect("pieces_a", "pieces_b"))
    return pairs.select("id_a", "id_b", (shared / (smaller + larger - shared)).alias("similarity")).where(F.col("similarity") >= least)


def similar_addresses(incidents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of addresses with one house number that share most of their three-character pieces.

    The columns are ``address_a`` and ``address_b`` (in code point order),
    ``similarity`` (shared pieces over all pieces of the two, at least
    ``least``) and ``n_a`` and ``n_b``, the incidents at each.  Case and extra
    white space of the location don't matter.

    Streets are compared once for all house numbers, and similar ones are then
    looked up at each house number.  Long addresses, which hardly come again at
    other house numbers, and those without a number are compared within their
    ``home``, the house; addresses that can be similar to both kinds take part in both.
    """
    everywhere, house = F.array(F.lit("")), F.array("house")
    homes = (
        F.when((F.col("house_size") > NUMBER_PIECES) | (F.col("size") > STREET_PIECES), house)
        .when(F.col("size") >= STREET_PIECES * least, F.concat(everywhere, house))
        .otherwise(everywhere)
    )
    addresses = materialized(split_addresses(incidents).withColumn("home", F.explode(homes)))
    kind = ["home", "house_size", "n_house", "size", "street", "own"]
    pieces = F.when(F.col("own") != "", F.transform(F.split("own", "\n"), as_number)).otherwise(F.array().cast("array<long>"))
    streets = addresses.select(*kind).distinct().select("*", F.monotonically_increasing_id().alias("id"), pieces.alias("pieces"))
    streets = materialized(streets)
    placed = materialized(addresses.join(streets.select("id", *kind).hint("merge"), kind).select("id", "house", "address", "n"))

    def side(name: str) -> DataFrame:
        return placed.select("house", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "address", "n")))

    at_houses = similar_streets(streets, least).join(side("a").hint("merge"), "id_a")
    return at_houses.join(side("b").hint("merge"), ["house", "id_b"]).select("address_a", "address_b", "similarity", "n_a", "n_b")


SIMILAR_ADDRESSES_SQL = f"""
WITH a AS (SELECT trim(regexp_replace(upper(location), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS address, count(*) AS n
           FROM {q.INCIDENTS} i WHERE location IS NOT NULL GROUP BY 1),
p AS (SELECT *, split_part(address, ' ', 1) AS house,
             list_distinct(list_transform(range(1, greatest(length(address) - 1, 2)), lambda k: substr(address, k, 3))) AS pieces FROM a),
s AS (SELECT x.address AS address_a, y.address AS address_b, len(list_intersect(x.pieces, y.pieces)) AS shared,
             len(x.pieces) + len(y.pieces) AS both_sizes, x.n AS n_a, y.n AS n_b
      FROM p x JOIN p y ON x.house = y.house AND x.address < y.address)
SELECT address_a, address_b, CAST(shared AS DOUBLE) / (both_sizes - shared) AS similarity, n_a, n_b FROM s
WHERE CAST(shared AS DOUBLE) / (both_sizes - shared) >= 0.75
"""
