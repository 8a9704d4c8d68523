"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

Every vector belongs to the shard of its nearest pivot, where it is part of a
graph in which each vector keeps a few neighbours that lie in different
directions. It also visits the other shards whose pivots are nearly as close,
as vectors in range may belong there. A search starts at the medoid, moves
greedily to ever closer vectors, and then expands through everything in range.
Shards larger than a block are built and searched block by block, so that no
task holds a group of unbounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.session import stored

#: Vectors of one shard that a task holds as a graph.
BLOCK = 128

#: Visitors of a shard that a task looks up in one block.
VISITORS = 512


def _pivots(sample: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Unit centres of ``count`` clusters (spherical k-means)."""
    pivots = sample[np.random.default_rng(seed).choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(6):
        nearest = (sample @ pivots.T).argmax(1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), pivots)
    # Pivots within one tight group would tear it apart; the first of them takes it whole.
    apart = []
    for pivot in pivots:
        if not apart or (np.stack(apart) @ pivot).max() < 0.8:
            apart.append(pivot)
    return np.stack(apart)


def robust_prune(vectors: np.ndarray, degree: int, slack: float = 1.2) -> list[np.ndarray]:
    """For each vector up to ``degree`` neighbours: the closest, skipping those much closer to one already taken."""
    alike = vectors @ vectors.T
    apart = np.sqrt(np.maximum(2 - 2 * alike, 0))
    out = []
    for k, order in enumerate(np.argsort(apart, axis=1, kind="stable")):
        open_, taken = np.ones(len(vectors), bool), []
        open_[k] = False
        for near in order:
            if open_[near]:
                taken.append(near)
                if len(taken) == degree:
                    break
                open_ &= slack * apart[near] > apart[k]
                open_[near] = False
        out.append(np.array(taken, np.int64))
    return out


def neighbour_graph(vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are neighbours (in both directions), and where searches start: the medoid and one vector of each separate part."""
    linked = np.zeros((len(vectors), len(vectors)), bool)
    for k, near in enumerate(robust_prune(vectors, degree)):
        linked[k, near] = True
    linked |= linked.T
    np.fill_diagonal(linked, True)
    part, last = np.arange(len(vectors)), None
    while last is None or (part != last).any():
        last, part = part, np.where(linked, part, len(vectors)).min(1)
    return linked, np.union1d(part, (vectors @ vectors.sum(0)).argmax())


def range_search(query: np.ndarray, vectors: np.ndarray, linked: np.ndarray, starts: np.ndarray, least: float, width: int) -> np.ndarray:
    """Vectors with a cosine of at least ``least``: greedy best-first search, then expansion of all in range."""
    alike, expanded = np.full(len(vectors), -np.inf), np.zeros(len(vectors), bool)
    alike[starts] = vectors[starts] @ query
    while True:
        floor = np.partition(alike, -width)[-width] if len(alike) > width else -np.inf
        open_ = np.flatnonzero(~expanded & (alike > -np.inf) & ((alike >= floor) | (alike >= least)))
        if not len(open_):
            return np.flatnonzero(alike >= least)
        best = open_[np.argsort(-alike[open_])[:8]] if alike[open_].max() < least else open_[alike[open_] >= least]
        expanded[best] = True
        new = np.flatnonzero(linked[best].any(0) & (alike == -np.inf))
        alike[new] = vectors[new] @ query


def _links(placed: DataFrame, least: float, degree: int, width: int) -> tuple[DataFrame, DataFrame]:
    """The number of links of each vector (id, n), and links (src, dst) that join what is linked."""
    members = placed.select("id", "label", "vector", "copies", "shards", F.posexplode("shards").alias("place", "shard")).withColumn("home", F.col("place") == 0)
    count = lambda home, size: F.ceil(F.count_if(F.col("home") == home) / size).cast("int")
    sizes = members.groupBy("label", "shard").agg(count(True, BLOCK).alias("blocks"), count(False, VISITORS).alias("visits")).where("blocks > 0")
    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    members = members.join(sizes, ["label", "shard"]).withColumn("block", F.when(F.col("home"), part("blocks")).otherwise(F.col("blocks") + part("visits")))
    # Blocks of a shard are searched for each other's vectors and for those of its visitors.
    others = F.sequence(F.lit(0), F.col("blocks") - 1 + F.when(F.col("home"), F.col("visits")).otherwise(0))
    asked = members.withColumn("other", F.explode(others))
    asked = asked.select("label", "shard", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "home", "id", "vector", "copies", "shards")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, copies = (np.stack(group[x].to_numpy()) for x in ("id", "vector", "copies"))
        block, home, shard = group["block"].to_numpy(), group["home"].to_numpy(), group["shard"].iloc[0]
        linked = np.zeros((len(ids), len(ids)), bool)
        for one in np.unique(block[home]):
            own = np.flatnonzero(block == one)
            graph = neighbour_graph(vectors[own], degree)
            for q in np.flatnonzero(block != one) if group["a"].iloc[0] != group["b"].iloc[0] else own:
                linked[q, own[range_search(vectors[q], vectors[own], *graph, least, width)]] = True
        linked |= linked.T
        np.fill_diagonal(linked, False)
        # A visitor's link can also be found in its own shard if the other vector visits that; such links are named, to count once.
        twice, shards = np.zeros_like(linked), [set(x) for x in group["shards"]]
        for q in np.flatnonzero(~home):
            for k in np.flatnonzero(linked[q]):
                twice[q, k] = twice[k, q] = group["shards"].iloc[q][0] in shards[k]
        alone = (linked & ~twice) @ copies
        some, (src, dst), joins, top = np.flatnonzero(alone), np.nonzero(twice), [], np.arange(len(ids))
        for q in np.flatnonzero(linked.any(1)):
            for k in np.flatnonzero(linked[q] & (top != top[q])):
                if top[k] != top[q]:
                    joins.append((q, k))
                    top[top == top[k]] = top[q]
        a, b = np.array(joins, np.int64).reshape(-1, 2).T
        return pd.DataFrame({
            "id": ids[np.concatenate([some, src, a])], "n": np.concatenate([alone[some], copies[dst], np.zeros(len(a), np.int64)]),
            "other": pd.array([*[None] * len(some), *ids[dst], *ids[b]], "Int64"),
        })

    answers = stored(asked.groupBy("label", "shard", "a", "b").applyInPandas(search, "id long, n long, other long"), "vector-links")
    named = answers.where("n > 0 and other is not null").distinct()
    counts = answers.where("other is null").union(named).groupBy("id").agg(F.sum("n").alias("n"))
    return counts, answers.where("n = 0").select(F.col("id").alias("src"), F.col("other").alias("dst"))


def near_vectors(vectors: DataFrame, least: float = 0.93, degree: int = 16, sample: int = 20_000, audited: int = 200, wanted: float = 0.9,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, and group what is linked.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included), ``kept``
    (whether that is its own id) and ``recall`` (the share of true links found, as
    measured by brute force for ``audited`` vectors against all others; null if
    they have none). While that is below ``wanted``, the search is repeated with
    more shards per vector and more steps, in the end through all vectors. Vectors that are null, zero or hold null or non-finite
    numbers, and those without a label or id, link with nothing. Rows equal in id,
    label and vector count as other vectors to each other. Only the pivots are
    fitted on a bounded sample (``sample`` vectors, chosen by a hash); all vectors
    are indexed and searched, and every cosine is checked in double precision.
    """
    numbers = F.transform(vector_col, lambda x: x.cast("double"))
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), numbers.alias("raw"))
    top = F.array_max(F.transform("raw", F.abs))
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (top > 0)
    scaled = plain.withColumn("raw", F.when(fit, F.transform("raw", lambda x: x / top)))
    unit = F.transform("raw", lambda x: x / F.sqrt(F.aggregate("raw", F.lit(0.0), lambda a, y: a + y * y)))
    rows = scaled.select("id", F.concat_ws(" ", F.size("raw"), "label").alias("label"), unit.alias("vector"))
    rows = stored(rows.withColumns({k: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "label", "vector")) for k in ("key_a", "key_b")}), "vectors")
    # Exact copies are searched for once, and count as many links as they are.
    unit = stored(
        rows.where("vector is not null").groupBy("key_a", "key_b")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors",
    )

    counts = {r.label: r.n for r in unit.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(sample).collect()}
    some = unit.orderBy(F.xxhash64("id"), "id").limit(sample).select("label", "vector").toPandas()
    pivots = {label: _pivots(np.stack(group.to_numpy()), max(1, min(counts.get(label, 1) // BLOCK, len(group) // 4))) for label, group in some.groupby("label")["vector"]}

    def place(reach: float) -> DataFrame:
        """Each vector with its shards, its own one first."""

        @F.pandas_udf("array<int>")
        def nearest(labels: pd.Series, vector: pd.Series) -> pd.Series:
            rows = []
            for x, v in zip(labels, vector, strict=True):
                alike = pivots[x] @ v if x in pivots else np.zeros(1)
                # Vectors in range differ by at most this length. Seen along the line between two pivots, that is mostly shorter by the root of the dimensions.
                margin = reach * np.sqrt(2 - 2 * least) * np.sqrt(2 / len(v))
                order = np.argsort(-alike, kind="stable")
                rows.append(order[alike[order] >= alike.max() - margin].astype(np.int32))
            return pd.Series(rows)

        return stored(unit.select("id", "label", "vector", "copies", nearest("label", "vector").alias("shards")), "vectors")

    reach, width, recall = 2.0, 24, None
    while True:
        placed = place(reach)
        links, joins = _links(placed, least, degree, width)
        recall = _recall(placed, links, least, audited)
        if recall is None or recall >= wanted or (width >= BLOCK and reach >= 1000):
            break
        reach, width = reach * 4, width * 2
    groups = components(joins)
    found = unit.select("key_a", "key_b", F.col("id").alias("first"), "copies", "id").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    found = found.select("key_a", "key_b", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return rows.select("id", "key_a", "key_b").join(found, ["key_a", "key_b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"), F.lit(recall).cast("double").alias("recall"),
    )


def _recall(placed: DataFrame, links: DataFrame, least: float, audited: int) -> float | None:
    """The share of true links that ``links`` has, for ``audited`` vectors compared with all others."""
    asked = placed.orderBy(F.xxhash64(F.lit("audit"), "id")).limit(audited).select("id", "label", "vector").toPandas()

    @F.pandas_udf("array<long>")
    def truth(ids: pd.Series, labels: pd.Series, vectors: pd.Series) -> pd.Series:
        rows = []
        for i, label, vector in zip(ids, labels, vectors, strict=True):
            same = ((asked["label"] == label) & (asked["id"] != i)).to_numpy()
            close = np.stack(asked["vector"].to_numpy()[same]) @ vector >= least if same.any() else np.zeros(0, bool)
            rows.append(asked["id"].to_numpy()[same][close])
        return pd.Series(rows)

    true = placed.select("copies", F.explode(truth("id", "label", "vector")).alias("id")).groupBy("id").agg(F.sum("copies").alias("true"))
    return true.join(links, "id", "left").agg(F.sum(F.coalesce("n", F.lit(0))) / F.sum("true")).first()[0]
