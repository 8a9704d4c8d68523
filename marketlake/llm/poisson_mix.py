"""Mix sources to target weights by Poisson replication, with SQL functions only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored


#: A document's copies are drawn in parts with at most this mean: sums of Poisson variables are Poisson.
PART_RATE = 8.0


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = 20,
    source_col: str = "source", id_col: str = "doc_id",
) -> DataFrame:
    """Repeat and drop documents so that each source gets its share, in random order.

    ``weights`` gives the relative share of each source; a source it doesn't name
    gets none, and without ``weights`` all get the same. The result has about
    ``size`` times as many documents as the input. Each document appears as often
    as a Poisson variable says whose mean is its source's repetition rate; a hash
    of ``seed`` and the id picks the variable's quantile, so a rerun gives the
    same mix. Returns all columns and ``copy_no``, which tells copies apart (1, 2, ...
    up to 99, then with gaps; it replaces a column of that name). Null is a source of its own (named "" in ``weights``); rows
    that repeat an id are repeated alike.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    counts = stored(docs.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("docs")), "source-counts")
    if weights is None:
        share = F.lit(1.0)
    else:
        share = F.coalesce(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")].cast("double"), F.lit(0.0)) if weights else F.lit(0.0)
    shared = counts.withColumn("share", share)
    total, shares = shared.agg(F.sum("docs"), F.sum("share")).first()
    rates = shared.where("share > 0").select("source", (F.col("share") * (size * (total or 0) / (shares or 1.0)) / F.col("docs")).alias("rate"))
    rates = rates.withColumn("parts", F.ceil(F.col("rate") / PART_RATE).cast("int")).withColumn("rate", F.col("rate") / F.col("parts"))
    # Cumulative Poisson probabilities of 0, 1, ... copies.
    steps = F.expr("sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 20) as int))")
    chances = F.aggregate(
        steps, F.expr("struct(exp(-rate) AS last, array(exp(-rate)) AS sums)"),
        lambda a, k: F.struct((a["last"] * F.col("rate") / k).alias("last"), F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["last"] * F.col("rate") / k)).alias("sums")),
    )
    # Written out, the table's true size is known, and the planner broadcasts it only if it's small.
    rates = stored(rates.select("source", "parts", chances["sums"].alias("chances")), "source-rates")

    rows = docs.drop("copy_no").select(F.struct("*").alias("doc"), source.alias("source"), F.col(id_col).alias("id")).join(rates, "source")
    once = rows.where("parts = 1").withColumn("part", F.lit(0))
    if rates.where("parts > 1").isEmpty():
        rows = once
    else:  # the parts of a document from a rare source are dealt to many tasks
        many = rows.where("parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = once.unionByName(many.repartition(F.xxhash64("id", "part")))
    drawn = F.when(F.col("part") == 0, F.xxhash64(F.lit(seed), "id")).otherwise(F.xxhash64(F.lit(seed), "id", "part"))
    drawn = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    copies = rows.withColumn("drawn", drawn).withColumn("copies", F.size(F.filter("chances", lambda p: p <= F.col("drawn")))).where("copies > 0")
    copies = copies.withColumn("copy_no", F.explode(F.sequence(F.col("part") * 100 + 1, F.col("part") * 100 + F.col("copies"))))
    place = F.xxhash64(F.lit(seed + 1), "id", "copy_no")
    return copies.select("doc", "copy_no", place.alias("place")).repartition("place").sortWithinPartitions("place").select("doc.*", "copy_no")
