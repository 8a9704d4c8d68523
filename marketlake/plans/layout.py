"""Time-chunked Parquet tables: write, read with chunk pruning, keyed merge, upkeep.

A table is a Parquet folder partitioned by ``chunk``, the first day of the
fixed-width time chunk (aligned to 1970-01-01 UTC) holding the row's time
column. Because the time column is part of every key, a row never changes
chunk, so a merge reads and rewrites only the chunks its changes fall in:

1. the distinct chunks of the changes are listed (a handful of dates);
2. the stored rows of those chunks that share a key with the changes are merged
   with them; the result has one row per change and is persisted;
3. new keys are appended as new files, and only the chunks with a real update
   are written anew: their other rows, and the merged ones.

A delivery that repeats the stored values changes nothing but the row's delivery
number. Such numbers are appended to a small table of their own, ``_newer``, and
count as the row's number from then on: an older delivery that arrives later still
loses, and no chunk is rewritten. They move into the chunk when it is next written.

Within a chunk, rows are sorted by series and then time, so a read of one series
skips most pages and row groups by their statistics; a Bloom filter on the symbol
serves row groups with too many symbols for a dictionary.

A replaced chunk is first written in full beside the table, then the old folder
is moved out and the new one in, and only then is the old one deleted. A write
that is cut short therefore loses nothing: the next write to the table moves in
any folder that was on its way. A merge is single-writer and not atomic across
chunks; a failed merge is completed by running it again, since every merge is
idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import specs
from marketlake.functions.scalars import chunk_of, chunk_start_ts
from marketlake.operators.keyed import INSERTED, UNCHANGED, UPDATED, hidden_columns, merge_frames, stamp_new_rows
from marketlake.session import list_dirs, list_files, move_path, path_exists, remove_path, touch_file


def stored_schema(spec: specs.TableSpec) -> T.StructType:
    fields = list(spec.schema.fields)
    for h in hidden_columns(spec):
        fields.append(T.StructField(h, T.LongType() if h == "_seq" else T.StringType(), True))
    fields.append(T.StructField("chunk", T.DateType(), True))
    return T.StructType(fields)


def with_chunk(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    return df.withColumn("chunk", chunk_of(F.col(spec.time_col), spec.chunk_days))


def _chunk_bound(value, days: int) -> dt.date:
    """The chunk day holding a Python timestamp or date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.date()
    n = (value - dt.date(1970, 1, 1)).days
    return dt.date(1970, 1, 1) + dt.timedelta(days=(n // days) * days)


def read_table(spark: SparkSession, spec: specs.TableSpec, path: str, start=None, end=None) -> DataFrame:
    """Read a stored table, keeping ``start <= time < end`` when given.

    The time filter is paired with a filter on ``chunk`` so the scan skips
    whole chunk folders, and is pushed into the Parquet reader for row-group
    skipping inside the chunks it opens.
    """
    if isinstance(start, dt.datetime):
        start = start.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(end, dt.datetime):
        end = end.strftime("%Y-%m-%d %H:%M:%S.%f")
    schema = stored_schema(spec)
    if not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    t = F.col(spec.time_col)
    if start is not None:
        df = df.where(F.col("chunk") >= F.lit(_chunk_bound(start, spec.chunk_days))).where(
            t >= F.lit(start).cast("timestamp")
        )
    if end is not None:
        df = df.where(F.col("chunk") <= F.lit(_chunk_bound(end, spec.chunk_days))).where(
            t < F.lit(end).cast("timestamp")
        )
    return df


def public(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """The table's public columns, in order."""
    return df.select(*spec.names)


def series_order(spec: specs.TableSpec) -> list[str]:
    """How a stored chunk is sorted: by series, then time."""
    return ["chunk", *[k for k in spec.key if k != spec.time_col], spec.time_col]


def clustered(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Cluster rows by chunk before a partitioned write.

    After a shuffle on the key every task holds rows of every chunk, so a
    partitioned write would produce tasks x chunks small files. The ``rebalance`` hint hash-clusters rows by chunk and lets
    adaptive execution split a hot chunk over several tasks and merge small
    ones, so files stay few and of a reasonable size without a sampling pass.
    """
    return df.hint("rebalance", "chunk").sortWithinPartitions(*series_order(spec))


def _chunk_writer(df: DataFrame) -> DataFrameWriter:
    w = df.write.partitionBy("chunk")
    if "symbol" in df.columns:
        w = w.option("parquet.bloom.filter.enabled#symbol", "true").option("parquet.bloom.filter.expected.ndv#symbol", "100000")
    return w


def write_table(df: DataFrame, spec: specs.TableSpec, path: str) -> None:
    """Replace the whole table at ``path`` with ``df`` (public plus hidden columns)."""
    cols = spec.names + hidden_columns(spec)
    _chunk_writer(clustered(with_chunk(df.select(*cols), spec), spec)).mode("overwrite").parquet(path)


#: Folders beside the chunks that hold replacements on their way; readers skip names with this start.
_SWAP = "_swap-"
#: Folder of delivery numbers that are newer than those in the chunks, and how many files of them a chunk may gather.
_NEWER, _MOST_NEWER = "_newer", 32


def _numbered(rows: DataFrame, spec: specs.TableSpec, path: str) -> DataFrame:
    """Stored ``rows`` with the newest delivery number known for each."""
    spark, key = rows.sparkSession, list(spec.key)
    if not list_dirs(spark, f"{path}/{_NEWER}"):
        return rows
    fields = [f for f in stored_schema(spec) if f.name in (*key, "_seq", "chunk")]
    newer = spark.read.schema(T.StructType(fields)).parquet(f"{path}/{_NEWER}").groupBy("chunk", *key).agg(F.max("_seq").alias("_newest"))
    return rows.join(newer, ["chunk", *key], "left").withColumn("_seq", F.greatest("_seq", "_newest")).select(*rows.columns)


def _replace_chunks(df: DataFrame, path: str) -> None:
    """Put ``df`` (rows with their ``chunk``) in place of the chunks it has rows for."""
    spark, swap = df.sparkSession, f"{path}/{_SWAP}{uuid.uuid4().hex[:12]}"
    _chunk_writer(df).parquet(f"{swap}/new")
    stored, numbered = set(list_dirs(spark, path)), set(list_dirs(spark, f"{path}/{_NEWER}"))
    for chunk in list_dirs(spark, f"{swap}/new"):
        if chunk in stored:
            move_path(spark, f"{path}/{chunk}", f"{swap}/old/{chunk}")
        move_path(spark, f"{swap}/new/{chunk}", f"{path}/{chunk}")
        if chunk in numbered:
            move_path(spark, f"{path}/{_NEWER}/{chunk}", f"{swap}/numbers/{chunk}")
    remove_path(spark, swap)


def finish_replacements(spark: SparkSession, path: str) -> list[str]:
    """Move in the chunks whose replacement was cut short between its two moves; returns their folder names.

    What else an unfinished write left behind is set aside under another hidden name.
    """
    names, moved = list_dirs(spark, path), []
    for name in names:
        if name.startswith(_SWAP):
            for chunk in list_dirs(spark, f"{path}/{name}/old"):
                if chunk not in names:
                    source = "new" if chunk in list_dirs(spark, f"{path}/{name}/new") else "old"
                    move_path(spark, f"{path}/{name}/{source}/{chunk}", f"{path}/{chunk}")
                    moved.append(chunk)
            move_path(spark, f"{path}/{name}", f"{path}/_unfinished-{name[len(_SWAP):]}")
    return moved


def chunk_dirs(spark: SparkSession, path: str) -> list[dt.date]:
    """The chunk folders present at ``path``."""
    out = []
    for name in list_dirs(spark, path):
        if name.startswith("chunk="):
            out.append(dt.date.fromisoformat(name[len("chunk="):]))
    return sorted(out)


def drop_chunks(spark: SparkSession, path: str, chunks: list[dt.date]) -> None:
    """Remove whole chunk folders so that no read path still sees their files."""
    for c in chunks:
        remove_path(spark, f"{path}/{_NEWER}/chunk={c.isoformat()}")
        remove_path(spark, f"{path}/chunk={c.isoformat()}")


@dataclass
class MergeResult:
    changes: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    chunks_touched: int = 0
    chunks_rewritten: int = 0


def merge_into(
    spark: SparkSession,
    spec: specs.TableSpec,
    path: str,
    changes: DataFrame,
    mode: str = "replace",
) -> MergeResult:
    """Merge ``changes`` (valid, normalised, one row per key) into the table at ``path``.

    See ``marketlake.operators.keyed.merge_frames`` for the modes.

    The batch's keys are joined with the touched chunks to find the stored rows
    they match; the planner broadcasts the keys when they are few. Only chunks
    where a matched key really changes are rewritten; chunks that merely gain
    new keys get the new rows appended as new files, and repeated values only
    leave their delivery numbers.

    Chunks that change are written anew and swapped in. Every path is idempotent: a
    replayed batch matches its own earlier writes and changes nothing.
    Returns the counts of the write; ``changes`` is the number of change rows.
    """
    changes = with_chunk(changes, spec)
    finish_replacements(spark, path)
    existing = set(chunk_dirs(spark, path))
    if not existing:
        return _insert_all(spark, spec, path, changes)
    changes = changes.persist()
    try:
        touched = sorted(r[0] for r in changes.select("chunk").distinct().collect())
        if not touched:
            return MergeResult()
        return _merge_matches(spark, spec, path, changes, mode, touched, existing)
    finally:
        changes.unpersist()


def _merge_matches(spark, spec, path, changes, mode, touched, existing) -> MergeResult:
    key, cols = list(spec.key), spec.names + hidden_columns(spec) + ["chunk"]
    target = read_table(spark, spec, path).where(F.col("chunk").isin([c for c in touched if c in existing]))
    hits = _numbered(target.join(changes.select(*key), key, "left_semi"), spec, path)
    # one row per change: the stored row it matches, merged with it, or the new row
    merged = with_chunk(merge_frames(hits.drop("chunk"), changes.drop("chunk"), spec, mode), spec).persist()
    try:
        per_chunk = merged.groupBy("chunk").agg(
            F.count(F.lit(1)).alias("given"),
            F.count_if(F.col("_outcome") == INSERTED).alias("ins"),
            F.count_if(F.col("_outcome") == UPDATED).alias("upd"),
            F.count_if(F.col("_outcome") == UNCHANGED).alias("same"),
            F.count_if(F.col("_advanced")).alias("adv"),
        ).collect()
        full = {r["chunk"] for r in per_chunk if r["adv"] and len(list_files(spark, f"{path}/{_NEWER}/chunk={r['chunk']}")) >= _MOST_NEWER}
        rewrite = [r["chunk"] for r in per_chunk if r["upd"] or r["chunk"] in full]
        elsewhere = ~F.col("chunk").isin(rewrite)
        if any(r["ins"] for r in per_chunk if r["chunk"] not in rewrite):
            fresh = merged.where(elsewhere & (F.col("_outcome") == INSERTED)).select(*cols)
            _chunk_writer(clustered(fresh, spec)).mode("append").parquet(path)
        if any(r["adv"] for r in per_chunk if r["chunk"] not in rewrite):
            numbers = merged.where(elsewhere & F.col("_advanced")).select(*key, "_seq", "chunk")
            numbers.hint("rebalance", "chunk").write.mode("append").partitionBy("chunk").parquet(f"{path}/{_NEWER}")
        if rewrite:
            others = target.where(F.col("chunk").isin(rewrite)).join(merged.select(*key), key, "left_anti")
            rows = _numbered(others, spec, path).select(*cols).unionByName(merged.where(~elsewhere).select(*cols))
            _replace_chunks(clustered(rows, spec), path)
        return MergeResult(
            changes=sum(r["given"] for r in per_chunk),
            inserted=sum(r["ins"] for r in per_chunk),
            updated=sum(r["upd"] for r in per_chunk),
            unchanged=sum(r["same"] for r in per_chunk),
            chunks_touched=len(touched),
            chunks_rewritten=len(rewrite),
        )
    finally:
        merged.unpersist()


def _insert_all(spark: SparkSession, spec: specs.TableSpec, path: str, changes: DataFrame) -> MergeResult:
    """First write into an empty table: every change is an insert, so no join is
    needed and the counts are observed during the write itself."""
    obs = Observation(f"insert-{uuid.uuid4().hex[:8]}")
    cols = spec.names + hidden_columns(spec) + ["chunk"]
    rows = stamp_new_rows(changes, spec).select(*cols).observe(obs, F.count(F.lit(1)).alias("n"))
    _chunk_writer(clustered(rows, spec)).mode("append").parquet(path)
    chunks = len(chunk_dirs(spark, path))
    n = int(obs.get.get("n", 0) or 0) if chunks else 0
    return MergeResult(changes=n, inserted=n, chunks_touched=chunks, chunks_rewritten=chunks)


def rewrite_chunks(
    spark: SparkSession,
    spec: specs.TableSpec,
    path: str,
    chunks: list[dt.date],
    transform,
) -> None:
    """Replace the given chunks with ``transform(rows of those chunks)``.

    Chunks that end up empty are removed.
    """
    if not chunks:
        return
    finish_replacements(spark, path)
    src = _numbered(read_table(spark, spec, path).where(F.col("chunk").isin(chunks)), spec, path)
    out = clustered(transform(src), spec).persist()
    try:
        kept = {r[0] for r in out.select("chunk").distinct().collect()}
        if kept:
            _replace_chunks(out, path)
        drop_chunks(spark, path, [c for c in chunks if c not in kept])
    finally:
        out.unpersist()


#: Name of the empty file that marks a compacted chunk, followed by its number of data files.
_COMPACTED = "_compacted-"


def is_compacted(spark: SparkSession, path: str, chunk: dt.date) -> bool:
    """Whether nothing was written to the chunk since it was compacted: new files make its mark untrue."""
    names = list_files(spark, f"{path}/chunk={chunk.isoformat()}")
    return f"{_COMPACTED}{sum(n.endswith('.parquet') for n in names)}" in names


def compact_chunks(spark: SparkSession, spec: specs.TableSpec, path: str, chunks: list[dt.date], at_once: int = 16) -> list[dt.date]:
    """Rewrite chunks with their rows grouped by series and sorted by time; returns those that needed it.

    Chunks already compacted are skipped. ``at_once`` bounds the space that copies take.
    """
    finish_replacements(spark, path)
    due = [c for c in chunks if not is_compacted(spark, path, c)]
    order = series_order(spec)
    for k in range(0, len(due), at_once):
        some = due[k : k + at_once]
        rows = _numbered(read_table(spark, spec, path).where(F.col("chunk").isin(some)), spec, path)
        _replace_chunks(rows.repartitionByRange(*order).sortWithinPartitions(*order), path)
        for c in some:
            folder = f"{path}/chunk={c.isoformat()}"
            touch_file(spark, f"{folder}/{_COMPACTED}{sum(n.endswith('.parquet') for n in list_files(spark, folder))}")
    return due


def chunk_start_col() -> Column:
    return chunk_start_ts(F.col("chunk"))
