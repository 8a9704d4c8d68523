"""Group near-duplicate documents with SuperMinHash signatures.

Every shingle owns a random permutation of the signature's registers and puts
rising ranks into them in that order. A register keeps its smallest rank. As the
ranks of one shingle exclude each other, estimates vary less than those of
independent minima, and the work on a document stops once no register can
still fall. Documents that share a band of registers are compared by their full
shingle sets: first each with the smallest document it shares a band with, which
settles most groups of copies, then the rest of the bands that still span groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.text_arrays import FIRST, NOT_SPACE, SECOND, lower, pieces, scramble, word_bounds, word_keys
from marketlake.session import stored

#: Ranks in a signature, and the largest share of pairs at the limit that may have no band in common.
REGISTERS, MISSED = 192, 0.001

#: Documents that are compared with their leader in one go.
FOLLOWERS = 10_000

#: Shingle bytes of a block. What the leaders leave open is compared in pairs of blocks.
BLOCK_BYTES = 4 << 20

_STEP = 0xD1342543DE82EF95


def band_sizes(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each: the longest bands of which pairs with ``percent`` in common share one."""
    alike = max(percent, 1) / 100
    for rows in range(REGISTERS, 0, -1):
        if (1 - alike**rows) ** (REGISTERS // rows) <= MISSED:
            return REGISTERS // rows, rows
    return int(np.ceil(np.log(MISSED) / np.log1p(-alike))), 1


def signature(items: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash ranks (step in the high half, a random number in the low half) of a set of 64-bit keys."""
    ranks = np.full(registers, np.iinfo(np.int64).max)
    for step in range(registers):
        drawn = scramble(items + np.uint64(step * _STEP % 2**64))
        pick = step + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(registers - step)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            if step == 1:
                rows = np.arange(len(items))
                order = np.tile(np.arange(registers, dtype=np.uint16), (len(items), 1))
                order[rows, slot] = 0
            slot = order[rows, pick]
            order[rows, pick] = order[rows, step]
        np.minimum.at(ranks, slot, (drawn >> np.uint64(32)).astype(np.int64) + (step << 32))
        if ranks.max() < (step + 1) << 32:
            break
    return ranks


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted keys of each text's distinct shingles; shorter texts are one shingle, texts without words none."""
    for _, bounds, data in pieces(column):
        data = lower(data)
        starts, ends, first = word_bounds(data, bounds, NOT_SPACE)
        sums = FIRST.sums(word_keys(data, starts, ends))
        for a, b in zip(first[:-1], first[1:], strict=True):
            runs = np.arange(a, max(b - length, a) + 1) if b > a else np.zeros(0, np.int64)
            yield np.unique(FIRST.of(sums, runs, np.minimum(runs + length, b)))


def _signed(batch: pa.RecordBatch, length: int, percent: int) -> pa.RecordBatch:
    sizes, keys, bands = [], [], []
    count, rows = band_sizes(percent)
    weights = np.multiply.accumulate(np.full(rows, FIRST.base))
    for items in shingle_sets(batch.column("text"), length):
        sizes.append(len(items))
        keys.append((int(items.sum().view(np.int64)), int(scramble(items ^ SECOND.base).sum().view(np.int64))))
        if len(items):
            ranks = signature(items, count * rows).view(np.uint64).reshape(count, rows)
            bands.append(scramble((ranks * weights).sum(1) + np.arange(count, dtype=np.uint64)).view(np.int64))
        else:
            bands.append(None)
    a, b = zip(*keys, strict=True) if keys else ((), ())
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
        ["id", "n_shingles", "set_a", "set_b", "bands"],
    )


def _like_leader(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of documents to the leader before them, in a stream sorted by leader and part with the leader first."""
    now, own = None, None
    for batch in batches:
        src, dst = [], []
        for leader, part, follows, id_, items in zip(*(batch.column(c).to_pylist() for c in ("leader", "part", "follows", "id", "items")), strict=True):
            items = np.frombuffer(items, np.uint64)
            if not follows:
                now, own = (leader, part), items
            elif now == (leader, part):
                place = np.minimum(np.searchsorted(own, items), len(own) - 1)
                shared = int((own[place] == items).sum())
                if 100 * shared >= percent * (len(own) + len(items) - shared):
                    src.append(id_)
                    dst.append(leader)
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that join what is similar within one block: a forest, not all pairs."""
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.cumsum(sizes) - sizes
    _, group, members = np.unique(table.column("top").to_numpy(), return_inverse=True, return_counts=True)
    links, marked = [], np.zeros(codes.max() + 1, np.int64)
    # Members of the largest group are compared when it's the others' turn.
    for k in np.flatnonzero(group != members.argmax()):
        if (group != group[k]).any():
            own = codes[offsets[k] : offsets[k] + sizes[k]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], offsets)
            marked[own] = 0
            close = 100 * shared >= percent * (sizes + sizes[k] - shared)
            for other in np.unique(group[close]):
                if other != group[k]:
                    links.append((ids[k], ids[np.flatnonzero(close & (group == other))[0]]))
                    group[group == other] = group[k]
    src, dst = zip(*links, strict=True) if links else ((), ())
    return pa.table([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])


def _grouped(banded: DataFrame, links: DataFrame) -> DataFrame:
    """``banded`` with the smallest id linked to each document so far as ``top``."""
    return banded.join(components(links), F.col("first") == F.col("node"), "left").select("first", "band", F.coalesce("component", "first").alias("top"))


def _spanning(banded: DataFrame) -> DataFrame:
    """Bands whose documents still belong to several groups, and their smallest document."""
    return banded.groupBy("band").agg(F.min("first").alias("leader"), F.min("top").alias("low"), F.max("top").alias("high")).where("low < high").select("band", "leader")


def link_by_leaders(banded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each document with the smallest one it shares a band with; ``sets`` holds (id, items).

    Every set is sent once, and a leader once more for every ``FOLLOWERS`` of its documents.
    """
    led = banded.join(_spanning(banded), "band").where("first <> leader").groupBy(F.col("first").alias("id")).agg(F.min("leader").alias("leader"))
    parts = led.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / FOLLOWERS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    roles = led.join(parts, "leader").select("id", "leader", part.alias("part"), F.lit(True).alias("follows"))
    roles = roles.unionByName(parts.select(F.col("leader").alias("id"), "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("follows")))
    sorted_ = sets.join(stored(roles, "leaders"), "id").select("leader", "part", "follows", "id", "items").repartition("leader", "part").sortWithinPartitions("leader", "part", "follows")
    return sorted_.mapInArrow(lambda batches: _like_leader(batches, percent), "src long, dst long")


def blocks_to_compare(banded: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents of bands that still span several groups, dealt into pairs of blocks of bounded size."""
    open_ = stored(banded.join(_spanning(banded), "band"), "open-bands")
    clusters = components(open_.select(F.col("first").alias("src"), F.col("leader").alias("dst")))
    members = sets.join(stored(clusters.join(open_.select(F.col("first").alias("node"), "top").distinct(), "node"), "clusters"), F.col("id") == F.col("node"))
    size = F.ceil(F.sum(F.octet_length("items")) / BLOCK_BYTES)
    parts = stored(members.groupBy("component").agg(size.cast("int").alias("parts")), "clusters")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = members.join(parts, "component").select("component", "top", "id", "items", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return blocks.select("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "top", "id", "items")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or in a chain.

    Returns one row per document: the id, ``n_shingles`` (set size), ``component_id``
    (the smallest id in its group, itself included) and ``kept`` (whether that is
    its own id). Words are separated by ASCII white space, A-Z in lower case. Null,
    empty and blank texts stay alone. Rows that repeat an id are one document with
    several texts; rows without an id have a null component and are kept.

    Equal sets are merged first. However many documents share a band, none is left
    out, and no task holds more than two blocks of them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    signed = stored(
        rows.mapInArrow(lambda batches: (_signed(x, shingle_words, percent) for x in batches), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "signatures",
    )
    sets = stored(signed.where("id is not null and n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "signatures")
    banded = sets.select("first", F.explode("bands").alias("band"), F.col("first").alias("top"))
    banded = stored(banded.join(_spanning(banded).select("band"), "band").select("first", "band", "top"), "bands")

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), shingle_words)], pa.binary())], ["id", "items"])

    # Rows that repeat an id with another text have several sets; the one with the bands counts.
    met = stored(banded.select(F.col("first").alias("id")).distinct(), "bands")
    found = rows.join(met, "id").select("id", "text").mapInArrow(items, "id long, items binary").where(F.length("items") > 0)
    found = stored(found, "shingles")
    links = stored(link_by_leaders(banded, found, percent), "links")
    blocks = blocks_to_compare(stored(_grouped(banded, links), "bands"), found)
    links = links.union(blocks.groupBy("component", "a", "b").applyInArrow(lambda table: _linked(table, percent), "src long, dst long"))

    # Rows that repeat an id with another text tie the sets of their texts together.
    named = signed.where("id is not null and n_shingles > 0").select("id", "set_a", "set_b").join(sets.select("set_a", "set_b", "first"), ["set_a", "set_b"])
    several = named.groupBy("id").agg(F.min("first").alias("src"), F.max("first").alias("dst")).where("src < dst").select("src", "dst")
    groups = components(links.union(several))
    found = signed.join(sets.select("set_a", "set_b", "first"), ["set_a", "set_b"], "left").join(groups, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
