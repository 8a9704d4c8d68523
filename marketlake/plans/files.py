"""File jobs: NDJSON decode and batch ingest, NDJSON and CSV export, CSV restore,
dead-letter write, replay and re-ingest.

Ingest works on a DataFrame of ``(path, line_no, line)`` rows: either lines
read from files by ``sources.ndjson.read_lines`` (gzip or not) or the lines
table of the store's own file log. Every line ends in exactly one place: the
table (when it wins its key), the quarantine (undecodable, uncoercible or
invalid, with path, line number and reasons), or skipped (blank or comment).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import specs
from marketlake.operators import market as market_ops
from marketlake.operators.keyed import build_table, latest_by, stamp_new_rows
from marketlake.operators.validate import check_bars, check_fundamentals, check_news, check_options, split
from marketlake.plans import layout
from marketlake.plans.common import DEFAULT_TENANT_LABEL, kth_smallest, tenant_id_for
from marketlake.session import run_dir
from marketlake.sources import deadletter, ndjson
from marketlake.sources.joined import write_one_file
from marketlake.sources.packed import read_packed_lines
from marketlake.sources.feeds import built_table, checked_feed, load
from marketlake.sources.feeds_sql import (
    BARS_TABLE_CTE,
    FUNDAMENTALS_TABLE_CTE,
    KNOWN_TENANTS_CTE,
    NEWS_TABLE_CTE,
    OPTIONS_TABLE_CTE,
)

CHECK_OF_KIND = {"bars": check_bars, "fundamentals": check_fundamentals, "news": check_news, "options": check_options}
SPEC_OF_KIND = {"bars": specs.BARS, "fundamentals": specs.FUNDAMENTALS, "news": specs.NEWS, "options": specs.OPTIONS}


@dataclass
class IngestResult:
    table: DataFrame        # winning rows, public and hidden columns
    quarantine: DataFrame   # path, line_no, stage, reasons
    report: DataFrame       # per path: lines, ingested
    cached: tuple = ()      # intermediate frames shared by the outputs
    changes: DataFrame | None = None  # winning rows as changes to a stored table

    def release(self) -> None:
        """Drop the shared intermediates once the outputs are written."""
        for df in self.cached:
            df.unpersist()


def ndjson_read(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Decode the ingest lines: one row per non-skipped line with ``decoded`` and ``fields``.

    ``mode="strict"`` raises on the first undecodable line, naming its path
    and line number.
    """
    lines = load(spark, data_dir, "file_lines").where(F.col("kind") != "deadletter")
    out = ndjson.decode(lines.select("line_id", "path", "line_no", "line")).select(
        "line_id", "path", "line_no", "decoded", "fields"
    )
    if mode == "strict":
        bad = ndjson.first_undecodable(out)
        if bad:
            raise ValueError(f"{bad[0]}:{bad[1]}: line is not a JSON object")
    return out


def ingest_lines(lines: DataFrame, kind: str, tenants: DataFrame, order: list[str] | None = None, skip: bool = True) -> IngestResult:
    """Decode, coerce, validate and keep the latest line per key.

    ``order`` names the columns that order lines (default path, line_no);
    the last valid line of a key wins, NULLs included. Without ``skip``, blank
    lines and comments are quarantined instead of skipped.
    """
    spec = SPEC_OF_KIND[kind]
    order = order or ["path", "line_no"]
    decoded = ndjson.decode(lines, skip)
    parsed = ndjson.coerce(decoded.where("decoded"), kind).persist()
    ok = parsed.where(F.size("_coerce_errors") == 0)
    rows = ok.select(
        *ndjson.model_fields(kind),
        F.struct(*[F.col(c) for c in order]).alias("_src_order"),
        F.col("path").alias("_src_path"),
        F.col("line_no").alias("_src_line"),
        F.lit(0).cast("long").alias("seq"),
        F.current_timestamp().alias("received_at"),
    )
    checked = CHECK_OF_KIND[kind](rows, tenants).persist()
    valid, rejects = split(checked)
    winners = latest_by(valid, spec.key, order="_src_order")
    table = stamp_new_rows(winners, spec).select(*spec.names, "_seq")
    quarantine = (
        decoded.where(~F.col("decoded")).select("path", "line_no", F.lit("decode").alias("stage"),
                                                F.array(F.lit("not a JSON object")).alias("reasons"))
        .unionByName(parsed.where(F.size("_coerce_errors") > 0).select(
            "path", "line_no", F.lit("coerce").alias("stage"), F.col("_coerce_errors").alias("reasons")))
        .unionByName(rejects.select(
            F.col("_src_path").alias("path"), F.col("_src_line").alias("line_no"),
            F.lit("validate").alias("stage"), F.col("_broken").alias("reasons")))
    )
    report = (
        decoded.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
        .join(valid.groupBy(F.col("_src_path").alias("path")).agg(F.count(F.lit(1)).alias("ingested")), "path", "left")
        .select("path", "lines", F.coalesce("ingested", F.lit(0)).cast("long").alias("ingested"))
    )
    changes = winners.withColumn("_seq", F.lit(None).cast("long")).drop("_src_order")
    return IngestResult(table, quarantine, report, (parsed, checked), changes)


def _ingest_kind(spark: SparkSession, data_dir: str, kind: str, store: str | None) -> DataFrame:
    root = store or run_dir(spark, f"ingest-{kind}")
    lines = load(spark, data_dir, "file_lines").where(F.col("kind") == kind).select("path", "line_no", "line")
    return _write_ingest(spark, lines, kind, load(spark, data_dir, "tenants"), root)


def ingest_files(spark: SparkSession, files, kind: str, tenants: DataFrame, store: str | None = None,
                 path_column: str | None = None, any_name: bool = False) -> DataFrame:
    """Ingest NDJSON files of one kind into its table under ``store``.

    Gzip files are told by their suffix, or with ``any_name`` by their first bytes;
    then ``files`` has to name each file. Many tasks read a gzip file that this library wrote.

    ``files`` is a path, glob or list of paths; ``path_column`` names a
    partition column holding each file's logical path when the files were
    laid out partitioned by it. Writes the table in time chunks, the
    quarantine (undecodable, uncoercible and invalid lines with path and line
    number) and the per-file report, and returns the table.
    """
    root = store or run_dir(spark, f"ingest-{kind}")
    lines = read_packed_lines(spark, files) if any_name else ndjson.read_lines(spark, files, path_column=path_column)
    return _write_ingest(spark, lines, kind, tenants, root)


def _write_ingest(spark: SparkSession, lines: DataFrame, kind: str, tenants: DataFrame, root: str) -> DataFrame:
    spec = SPEC_OF_KIND[kind]
    res = ingest_lines(lines, kind, tenants)
    path = f"{root}/{spec.name}"
    layout.merge_into(spark, spec, path, res.changes, mode="diff")
    res.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/{kind}")
    res.report.write.mode("overwrite").parquet(f"{root}/reports/{kind}")
    res.release()
    return layout.public(layout.read_table(spark, spec, path), spec)


def ndjson_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest every bars, fundamentals, news and options file into its table.

    Returns the ingest report: per kind and file, the lines read (blank and
    comment lines skipped) and the rows ingested (valid lines).
    """
    root = store or run_dir(spark, "ingest")
    out = None
    for kind in ("bars", "fundamentals", "news", "options"):
        _ingest_kind(spark, data_dir, kind, root)
        rep = spark.read.parquet(f"{root}/reports/{kind}").select(F.lit(kind).alias("kind"), "path", "lines", "ingested")
        out = rep if out is None else out.unionByName(rep)
    return out


def coerce_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every ingest line by its kind's record model.

    One row per non-skipped line: ``coerced`` is true when the line is one
    JSON object whose required fields are present and whose values all
    parse; ``errors`` lists what failed (field and reason).
    """
    lines = load(spark, data_dir, "file_lines").where(F.col("kind") != "deadletter")
    decoded = ndjson.decode(lines.select("line_id", "kind", "path", "line_no", "line"))
    out = decoded.where(~F.col("decoded")).select(
        "line_id", "kind", "path", "line_no", F.lit(False).alias("coerced"),
        F.array(F.lit("line:not a JSON object")).alias("errors"),
    )
    for kind in ("bars", "fundamentals", "news", "options"):
        part = ndjson.coerce(decoded.where(F.col("decoded") & (F.col("kind") == kind)), kind).select(
            "line_id", "kind", "path", "line_no", (F.size("_coerce_errors") == 0).alias("coerced"),
            F.col("_coerce_errors").alias("errors"),
        )
        out = out.unionByName(part)
    return out


def ndjson_ingest_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest every bars file into an empty bars table (7-day chunks)."""
    return _ingest_kind(spark, data_dir, "bars", store)


def ndjson_ingest_fundamentals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest every fundamentals file into an empty fundamentals table."""
    return _ingest_kind(spark, data_dir, "fundamentals", store)


def ndjson_ingest_news(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest every news file into an empty news table."""
    return _ingest_kind(spark, data_dir, "news", store)


def ndjson_ingest_options(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest every options file into an empty options table (strikes rounded to cents)."""
    return _ingest_kind(spark, data_dir, "options", store)


def write_lines_file(df: DataFrame, line_col: str, order: list[str], dest: str, packed: bool | None = None) -> None:
    """Write ``line_col`` of ``df`` as one text file at ``dest`` in ``order``; gzip if ``packed``, by default for ``.gz``.

    Many tasks sort and write it, see ``sources.joined``.
    """
    write_one_file(df.orderBy(*order).select(line_col), dest, "text", dest.endswith(".gz") if packed is None else packed)


def export_slice(table: DataFrame, spec: specs.TableSpec, tenants: DataFrame, tenant: str | None, start, end,
                 vendor=None, symbol=None, timeframe=None) -> DataFrame:
    """One tenant's filtered slice with its NDJSON line (time order)."""
    scoped = market_ops.tenant_scope(table, tenants, tenant)
    cols = [c for c in spec.names if c not in ("created_at", "updated_at")]
    sl = market_ops.filtered_slice(scoped, spec, start, end, vendor, symbol, timeframe, columns=cols)
    return sl.withColumn("line", ndjson.to_ndjson_lines(sl, cols))


def ndjson_export(spark: SparkSession, data_dir: str, tenant: str | None = None, vendor=None, symbol=None,
                  timeframe=None, start: str = "2025-04-01 00:00:00", end: str = "2025-05-01 00:00:00",
                  out_path: str | None = None) -> DataFrame:
    """Export one tenant's bars slice as NDJSON in time order; returns its key columns and lines."""
    tenants = load(spark, data_dir, "tenants")
    tenant = tenant if tenant is not None else tenant_id_for(tenants, DEFAULT_TENANT_LABEL)
    sl = export_slice(built_table(spark, data_dir, "bars"), specs.BARS, tenants, tenant, start, end,
                      vendor, symbol, timeframe)
    dest = out_path or f"{run_dir(spark, 'export')}/bars.ndjson.gz"
    write_lines_file(sl, "line", list(specs.BARS.key), dest)
    return sl.select(*specs.BARS.key, "line")


def restore_backup(spark: SparkSession, data_dir: str, tenant: str | None = None, store: str | None = None) -> DataFrame:
    """Back up one tenant's bars as they stood midway through the feed, and restore them over the finished table.

    The backup is one gzip file without a suffix. Restored rows take the backup's values,
    nulls included, but keep their delivery numbers, so a delivery that arrives later
    still updates them. The store's ``reports/bars`` counts the lines read and the rows
    restored. Returns the whole table afterwards; no key is added or removed.
    """
    root, tenants, spec = store or run_dir(spark, "restore"), load(spark, data_dir, "tenants"), specs.BARS
    tenant = tenant if tenant is not None else tenant_id_for(tenants, DEFAULT_TENANT_LABEL)
    feed = load(spark, data_dir, "bar_feed")
    middle = kth_smallest(feed, "seq", (feed.select("seq").distinct().count() + 1) // 2)
    valid, _ = split(checked_feed(spark, data_dir, "bar_feed"))
    then = build_table(valid.where(F.col("_seq") <= F.lit(middle)), spec)
    backup = f"{root}/backup-of-bars"
    write_lines_file(export_slice(then, spec, tenants, tenant, None, None), "line", list(spec.key), backup, packed=True)
    layout.write_table(build_table(valid, spec), spec, f"{root}/{spec.name}")
    return ingest_files(spark, backup, "bars", tenants, root, any_name=True).select(*spec.key, *spec.measures)


def fill_template(template: str, **values) -> str:
    """Fill a path template; absent values become ALL (MIN/MAX for start/end),
    colons and spaces are dropped, slashes and backslashes become ``_``."""
    defaults = {"start": "MIN", "end": "MAX"}

    def clean(v: str) -> str:
        return re.sub(r"[/\\]", "_", re.sub(r"[: ]", "", v))

    filled = {k: clean(str(v)) if v not in (None, "") else defaults.get(k, "ALL") for k, v in values.items()}
    return template.format(**filled)


def ndjson_export_all(spark: SparkSession, data_dir: str, tenant: str | None = None, vendor=None, symbol=None,
                      timeframe=None, start: str | None = "2025-04-01T00:00:00Z", end: str | None = "2025-05-01T00:00:00Z",
                      template: str = "{table}-{vendor}-{symbol}-{start}-{end}.ndjson.gz",
                      out_dir: str | None = None) -> DataFrame:
    """Export one tenant's slice of each tenant table to its own NDJSON file; report rows written."""
    tenants = load(spark, data_dir, "tenants")
    tenant = tenant if tenant is not None else tenant_id_for(tenants, DEFAULT_TENANT_LABEL)
    root = out_dir or run_dir(spark, "export-all")
    rows = []
    for spec in (specs.BARS, specs.FUNDAMENTALS, specs.NEWS, specs.OPTIONS):
        name = fill_template(template, table=spec.name, vendor=vendor, symbol=symbol, timeframe=timeframe,
                             start=start, end=end)
        sl = export_slice(built_table(spark, data_dir, spec.name), spec, tenants, tenant, start, end,
                          vendor, symbol, timeframe).persist()
        try:
            write_lines_file(sl, "line", list(spec.key), f"{root}/{name}")
            rows.append((spec.name, name, sl.count()))
        finally:
            sl.unpersist()
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def write_csv_file(df: DataFrame, order: list[str], dest: str, null_marker: str = "\\N") -> None:
    """One headed CSV file at ``dest`` (gzip for ``.gz``): fields quoted where needed,
    quotes doubled, NULLs as the marker, empty strings as ``""`` (the writer's
    default, which the reader turns back into empty strings). Text equal to the
    marker would come back as NULL, so it fails the export."""
    for name in [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]:
        refused = F.raise_error(F.lit(f"{name} holds the text {null_marker}, which marks NULL; choose another null marker"))
        df = df.withColumn(name, F.when(F.col(name) == null_marker, refused).otherwise(F.col(name)))
    ordered = df.orderBy(*order) if order else df
    write_one_file(ordered, dest, "csv", dest.endswith(".gz"), **CSV_OPTIONS | {"nullValue": null_marker})


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType, null_marker: str = "\\N") -> DataFrame:
    """Read headed CSV files, each by many tasks unless a field holds a line break.

    Such a field leaves a line with an odd number of quotes, which a first pass over
    the lines looks for. Only then is a file read by a single task.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    opts = dict(CSV_OPTIONS, nullValue=null_marker, multiLine=str(broken).lower())
    return spark.read.options(**opts).schema(schema).csv(path)


NEWS_CSV_COLUMNS = ["published_at", "tenant_id", "vendor", "id", "symbol", "title", "url", "sentiment_score"]


def csv_export(spark: SparkSession, data_dir: str, tenant: str | None = None, start=None, end=None,
               null_marker: str = "\\N", out_path: str | None = None) -> DataFrame:
    """Export a tenant's news slice as one headed CSV file; returns the rows read back from it."""
    tenants = load(spark, data_dir, "tenants")
    tenant = tenant if tenant is not None else tenant_id_for(tenants, DEFAULT_TENANT_LABEL)
    news = market_ops.tenant_scope(built_table(spark, data_dir, "news"), tenants, tenant)
    sl = market_ops.filtered_slice(news, specs.NEWS, start, end, columns=NEWS_CSV_COLUMNS)
    dest = out_path or f"{run_dir(spark, 'csv-export')}/news.csv"
    write_csv_file(sl, list(specs.NEWS.key), dest, null_marker)
    schema = T.StructType([T.StructField(c, specs.NEWS.dtype(c)) for c in NEWS_CSV_COLUMNS])
    return read_csv_file(spark, dest, schema, null_marker)


BAR_CSV_COLUMNS = ["ts", "tenant_id", "vendor", "symbol", "timeframe", "open_price", "high_price",
                   "low_price", "close_price", "volume"]


def restore_bars_csv(spark: SparkSession, csv_path: str, tenants: DataFrame, table_path: str,
                     null_marker: str = "\\N") -> layout.MergeResult:
    """Load a headed CSV of bars by column position and upsert it into the table at ``table_path``.

    The record model is bypassed: values are checked, never fixed, so a
    symbol that is not upper case is refused. The last valid line of a key
    wins; restoring the same file again changes nothing.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in BAR_CSV_COLUMNS])
    raw = read_csv_file(spark, csv_path, schema, null_marker).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    vol = F.col("volume").try_cast(T.DecimalType(38, 18))
    typed = raw.select(
        F.col("ts").try_cast(T.TimestampType()).alias("ts"),
        "tenant_id", "vendor", "symbol", "timeframe", "open_price", "high_price", "low_price", "close_price",
        vol.try_cast(T.LongType()).alias("volume"),
        F.lit(None).cast("string").alias("id"),
        F.struct("_file", "_split", "_pos").alias("_src_order"),
        F.col("symbol").alias("_src_raw_symbol"),
        (F.col("ts").isNull() | F.col("ts").try_cast(T.TimestampType()).isNull()).alias("_src_bad_ts"),
        (F.col("volume").isNotNull() & (vol.isNull() | (vol != F.floor(vol)))).alias("_src_bad_volume"),
        F.lit(0).cast("long").alias("seq"),
        F.current_timestamp().alias("received_at"),
    )
    checked = check_bars(typed, tenants)
    extra = F.array_compact(F.array(
        F.when(F.col("_src_raw_symbol") != F.upper(F.col("_src_raw_symbol")), F.lit("symbol")),
        F.when(F.col("_src_bad_ts"), F.lit("ts")),
        F.when(F.col("_src_bad_volume"), F.lit("volume")),
    ))
    checked = checked.withColumn("_broken", F.array_sort(F.array_union("_broken", extra)))
    valid, _ = split(checked)
    winners = latest_by(valid, specs.BARS.key, order="_src_order").withColumn(
        "_seq", F.lit(None).cast("long")
    )
    return layout.merge_into(spark, specs.BARS, table_path, winners.drop("_src_order"), mode="diff")


def dlq_replay(spark: SparkSession, data_dir: str, max_records: int = 100) -> DataFrame:
    """The oldest decodable dead-letter records, missing fields defaulted."""
    lines = load(spark, data_dir, "file_lines").where(F.col("kind") == "deadletter").select("line_id", "line")
    return deadletter.oldest(deadletter.decode_records(lines), max_records)


def dlq_write(spark: SparkSession, data_dir: str, batch_id: int = 0, root: str | None = None) -> DataFrame:
    """Dead-letter the bar deliveries validation refuses; returns the records written."""
    root = root or f"{run_dir(spark, 'deadletter')}/bars"
    checked = checked_feed(spark, data_dir, "bar_feed")
    rejects = checked.where(F.size("_broken") > 0).dropDuplicates(["_seq"])
    items = [c for c in specs.BARS.names if c not in ("created_at", "updated_at")] + ["_seq"]
    records = deadletter.dead_letter_records(rejects, items, "bars", batch_id)
    deadletter.write_dead_letters(records, root, batch_id)
    return deadletter.read_dead_letters(spark, root)


def dlq_reingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Re-ingest every dead-lettered bar item through the normal validation and merge; what fails again is quarantined."""
    root = store or run_dir(spark, "dlq-reingest")
    lines = load(spark, data_dir, "file_lines").where(F.col("kind") == "deadletter").select("line_id", "line")
    records = deadletter.decode_records(lines)
    items = records.select("line_id", F.col("ts").alias("record_ts"), F.posexplode("items").alias("pos", "line"))
    items = items.select(
        F.col("line_id").cast("string").alias("path"), F.col("pos").cast("long").alias("line_no"),
        "line", "record_ts", "line_id", "pos",
    )
    res = ingest_lines(items, "bars", load(spark, data_dir, "tenants"), order=["record_ts", "line_id", "pos"], skip=False)
    path = f"{root}/bars"
    layout.merge_into(spark, specs.BARS, path, res.changes, mode="diff")
    res.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    res.report.write.mode("overwrite").parquet(f"{root}/reports/deadletter")
    res.release()
    return layout.public(layout.read_table(spark, specs.BARS, path), specs.BARS)



# Reference SQL (DuckDB): the oldest decodable dead-letter records, fields defaulted.
DLQ_REPLAY_SQL = r"""
WITH l AS (SELECT line_id, line FROM file_lines
           WHERE kind = 'deadletter' AND NOT regexp_matches(line, '^\s*$') AND NOT regexp_matches(line, '^\s*#')),
d AS (SELECT line_id, line FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT line_id,
       coalesce(TRY_CAST(json_extract_string(line, '$.ts') AS DOUBLE), 0.0) AS ts,
       coalesce(json_extract_string(line, '$.error'), '') AS error,
       coalesce(CAST(json_extract(line, '$.metadata') AS VARCHAR), '{}') AS metadata,
       coalesce(json_extract_string(line, '$.items[*]'), []) AS items
FROM d ORDER BY ts, line_id LIMIT 100
"""

# Reference SQL (DuckDB): decoded ingest lines and their top-level keys.
NDJSON_READ_SQL = r"""
WITH l AS (SELECT line_id, path, line_no, line FROM file_lines
           WHERE kind <> 'deadletter' AND NOT regexp_matches(line, '^\s*$') AND NOT regexp_matches(line, '^\s*#')),
d AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS decoded FROM l)
SELECT line_id, path, line_no, decoded,
       CASE WHEN decoded THEN list_sort(list_distinct(json_keys(line))) END AS fields
FROM d
"""

# Reference SQL (DuckDB): rows written per table by the default export of all tables.
_ACME = "(SELECT lower(id) FROM tenants WHERE tenant_id = 'acme-capital')"
_SLICE = "TIMESTAMP '2025-04-01 00:00:00' AND {t} < TIMESTAMP '2025-05-01 00:00:00'"
NDJSON_EXPORT_ALL_SQL = (
    f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {OPTIONS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}"
    + f"""
SELECT 'bars' AS table_name, 'bars-ALL-ALL-2025-04-01T000000Z-2025-05-01T000000Z.ndjson.gz' AS path,
       (SELECT count(*) FROM bars WHERE tenant_id = {_ACME} AND ts >= {_SLICE.format(t='ts')}) AS rows
UNION ALL SELECT 'fundamentals', 'fundamentals-ALL-ALL-2025-04-01T000000Z-2025-05-01T000000Z.ndjson.gz',
       (SELECT count(*) FROM fundamentals WHERE tenant_id = {_ACME} AND "asof" >= {_SLICE.format(t='"asof"')})
UNION ALL SELECT 'news', 'news-ALL-ALL-2025-04-01T000000Z-2025-05-01T000000Z.ndjson.gz',
       (SELECT count(*) FROM news WHERE tenant_id = {_ACME} AND published_at >= {_SLICE.format(t='published_at')})
UNION ALL SELECT 'options_snap', 'options_snap-ALL-ALL-2025-04-01T000000Z-2025-05-01T000000Z.ndjson.gz',
       (SELECT count(*) FROM options_snap WHERE tenant_id = {_ACME} AND ts >= {_SLICE.format(t='ts')})
""")


RESTORE_BACKUP_SQL = f"""WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE},
middle AS (SELECT quantile_disc(seq, 0.5) AS s FROM (SELECT DISTINCT seq FROM bar_feed)),
backup AS (
  SELECT * FROM bars_valid
  WHERE seq <= (SELECT s FROM middle) AND tenant_id = (SELECT lower(id) FROM tenants WHERE tenant_id = '{DEFAULT_TENANT_LABEL}')
  QUALIFY row_number() OVER (PARTITION BY ts, tenant_id, vendor, symbol, timeframe ORDER BY seq DESC) = 1)
SELECT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume FROM backup
UNION ALL
SELECT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume FROM bars
WHERE NOT EXISTS (SELECT 1 FROM backup b WHERE (b.ts, b.tenant_id, b.vendor, b.symbol, b.timeframe) = (bars.ts, bars.tenant_id, bars.vendor, bars.symbol, bars.timeframe))
"""
