"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming radius.

Everything here is SQL functions, so a text never leaves the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of more than three characters weigh three times as much as the short, mostly grammatical ones.
LONG_WORD, LONG_WEIGHT = 3, 3

#: Votes are summed in 16-bit counters, four to a number; this many words can't overflow them.
WORDS_AT_ONCE = (2**15 - 1) // LONG_WEIGHT

_COUNTERS = 0x0001000100010001


def simhash(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns and ``fingerprint``, a 64-bit SimHash of the whole text.

    Each word's hash votes on all 64 signed bits with the word's weight, once per
    occurrence. Words are separated by white space. Null counts as the empty text,
    which has a fingerprint too. Equal texts have equal fingerprints; rows that
    repeat are kept apart. Only vote counts are shuffled, never words or texts.
    """
    words = F.posexplode(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+")).alias("at", "word")
    # All words of a row are counted by the task that numbers it, so a rerun of the task can't mix numbers.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)], text_col)
    kept = ["row", *[f"keep_{k}" for k in range(len(keep))]]
    votes = rows.select(*kept, words).select(
        *kept, F.floor(F.col("at") / WORDS_AT_ONCE).alias("part"), F.xxhash64("word").alias("hash"),
        F.when(F.length("word") > LONG_WORD, F.lit(LONG_WEIGHT)).otherwise(F.lit(1)).cast("long").alias("weight"),
    )
    counted = votes.groupBy(*kept, "part").agg(
        F.sum("weight").alias("total"),
        *[F.sum(F.shiftright("hash", k).bitwiseAND(F.lit(_COUNTERS)) * F.col("weight")).alias(f"votes_{k}") for k in range(16)],
    )
    bits = [F.sum(F.shiftright(f"votes_{b % 16}", 16 * (b // 16)).bitwiseAND(F.lit(0xFFFF))) * 2 > F.sum("total") for b in range(64)]
    fingerprint = F.conv(F.concat(*[F.when(b, "1").otherwise("0") for b in reversed(bits)]), 2, -10).cast("long")
    return counted.groupBy(*kept).agg(fingerprint.alias("fingerprint")).select(*[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the cosine of the weighted word counts that two fingerprints estimate."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 3) -> DataFrame:
    """All pairs (query_id, id, distance) with fingerprints at most ``radius`` bits apart.

    Both inputs have columns ``id`` and ``fingerprint``. The 64 bits are cut into
    ``radius + spare`` blocks. Of two fingerprints within the radius at least
    ``spare`` blocks are equal, so a table for each choice of blocks finds every
    pair by plain equality. Equal fingerprints are looked up once. Rows with a
    null id or fingerprint match nothing.
    """
    blocks = radius + spare
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(blocks), spare)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        one = frame.where("id is not null and fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
        return one.select(name, F.explode(keys).alias("block"))

    near = tables(queries, "a").join(tables(fingerprints, "b"), "block").withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))
    near = near.where(F.col("distance") <= radius).select("a", "b", "distance").distinct()
    found = near.join(queries.select(F.col("id").alias("query_id"), F.col("fingerprint").alias("a")), "a")
    return found.join(fingerprints.select("id", F.col("fingerprint").alias("b")), "b").where("query_id <> id").select("query_id", "id", "distance")
