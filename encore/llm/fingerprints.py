"""96-bit SimHash fingerprints of texts and the search for similar ones, with built-in functions only.

Every pair of neighbouring words votes on each bit: for it where the pair's hash
has a one, against it where it has a zero, with the number of its letters as weight.
Texts that share most of their pairs agree in most bits.  A fingerprint depends on
its text alone, so those of a growing corpus stay comparable.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import quoted

HALF = 48              # bits in each of the two longs that make a fingerprint
MOST_LETTERS = 16      # that the weight of a pair of words counts
SALTS = 8
BLANKS = " \t\n\x0b\f\r"


def text_fingerprints(df: DataFrame, by: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``by`` and a ``fingerprint`` (a struct of two longs) for each of their distinct values.

    Letter case and the kind and length of white space do not matter.  Texts with
    the same ``by`` values vote together, nulls being a value like any other, so
    repeated rows have the fingerprint of one.  A null text and one without words
    have all bits zero.
    """
    text = F.lower(F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")))
    words = F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")
    pairs = F.arrays_zip(words.alias("one"), F.slice(words, 2, F.size(words)).alias("two"))
    keys = [f"by{i}" for i in range(len(by))]
    terms = df.select(*[F.col(quoted(c)).alias(k) for c, k in zip(by, keys)], F.explode(pairs).alias("pair"))
    one, two = F.col("pair.one"), F.col("pair.two")
    hashed = terms.select(
        *keys, F.xxhash64(one, two).alias("a"), F.xxhash64(two, one, F.lit(1)).alias("b"),
        F.least(F.length(one) + F.coalesce(F.length(two), F.lit(0)), F.lit(MOST_LETTERS)).cast("long").alias("weight"))

    def ones(half: str, bit: int) -> Column:
        return F.sum(F.when(F.col(half).bitwiseAND(F.lit(1 << bit)) != 0, F.col("weight")).otherwise(F.lit(0)))

    votes = hashed.groupBy(*keys).agg(F.sum("weight").alias("all"),
                                      *[ones(half, bit).alias(f"{half}{bit}") for half in "ab" for bit in range(HALF)])
    halves = [reduce(Column.bitwiseOR, [F.when(2 * F.col(f"{half}{bit}") > F.col("all"), F.lit(1 << bit))
                                        .otherwise(F.lit(0)).cast("long") for bit in range(HALF)]).alias(half)
              for half in "ab"]
    return votes.select(*[F.col(k).alias(c) for c, k in zip(by, keys)], F.struct(*halves).alias("fingerprint"))


def distance(one: Column, two: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum(F.bit_count(one.getField(half).bitwiseXOR(two.getField(half))) for half in "ab")


def likeness(one: Column, two: Column) -> Column:
    """The share of bits that two fingerprints have in common: about a half for unrelated texts, 1 for copies."""
    return 1 - distance(one, two) / (2 * HALF)


def digits(fingerprint: Column) -> Column:
    """The fingerprint as 24 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint.getField(half)), HALF // 4, "0") for half in "ab"]))


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; each distinct value counts once and
    nulls match nothing.  The bits are cut into ``radius`` + 2 blocks, so similar
    fingerprints agree in two blocks at least.  Every choice of two blocks is a table
    of its own, keyed by them, in which a query meets only what agrees there.  A key
    that very many fingerprints have is dealt to ``SALTS`` tasks.
    """
    edges = [round(i * 2 * HALF / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    tables = F.array(*[F.struct(F.lit((one | two) >> HALF).cast("long").alias("a"),
                                F.lit((one | two) & ((1 << HALF) - 1)).cast("long").alias("b"))
                       for one, two in combinations(blocks, 2)])

    def dealt(df: DataFrame, name: str, salts: Column) -> DataFrame:
        keyed = df.where("fingerprint is not null").select("fingerprint").distinct().select(
            F.col("fingerprint").alias(name), salts.alias("salt"), F.explode(tables).alias("table"))
        return keyed.select("*", *[F.col(name)[half].bitwiseAND(F.col("table")[half]).alias(f"key_{half}")
                                   for half in "ab"])

    asked = dealt(queries, "query", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    there = dealt(prints, "fingerprint", F.pmod(F.hash("fingerprint"), F.lit(SALTS)))
    apart = distance(F.col("query"), F.col("fingerprint"))
    return (asked.join(there, ["table", "key_a", "key_b", "salt"]).where(apart <= radius)
            .select("query", "fingerprint", apart.alias("distance")).distinct())
