"""Keyed writes on DataFrames: latest delivery per key, merge, insert-if-absent.

These are pure functions; ``marketlake.plans.layout`` applies them to the
touched chunks of a stored table.

Ordering: every row carries ``_seq``, the delivery order. Within a batch the
largest ``_seq`` of a key wins (a key repeated in one batch ends with its
last value); across batches the stored ``_seq`` is compared as well, so a
late delivery of an older version never overwrites a newer one and replaying
a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions.scalars import ident_from

INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"


def latest_by(df: DataFrame, key: list[str] | tuple[str, ...], order: str = "_seq", first: bool = False) -> DataFrame:
    """One row per key: the largest ``order`` (smallest when ``first``).

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a final
    one after it, so repeated keys are reduced map-side.
    """
    o = F.col(order).asc() if first else F.col(order).desc()
    w = Window.partitionBy(*key).orderBy(o)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stamp_new_rows(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Fill the bookkeeping columns of rows about to be inserted.

    ``id`` keeps a supplied value, else is derived from the key (a random id
    would differ on replay); ``created_at``/``updated_at`` take the arrival
    time of the delivery written.
    """
    out = df
    if "id" in spec.names and "id" not in spec.key:
        out = out.withColumn("id", F.coalesce(F.col("id"), ident_from(*[F.col(k) for k in spec.key])))
    out = out.withColumn("created_at", F.col("received_at")).withColumn("_seq", F.coalesce("_seq", F.lit(0)))
    if "updated_at" in spec.names:
        out = out.withColumn("updated_at", F.col("received_at"))
    return out


def hidden_columns(spec: specs.TableSpec) -> list[str]:
    """Stored columns that are not part of the table's public schema.

    ``_seq`` orders writes across batches; signals also keep ``_meta_key``,
    the canonical value of their metadata, so later writes compare JSON
    values without re-parsing stored documents.
    """
    return ["_seq", "_meta_key"] if spec.name == "signals" else ["_seq"]


def build_table(valid: DataFrame, spec: specs.TableSpec, first: bool = False) -> DataFrame:
    """The table an empty store holds after writing ``valid`` rows."""
    winners = latest_by(valid, spec.key, first=first)
    return stamp_new_rows(winners, spec).select(*spec.names, *hidden_columns(spec))


def _differs(spec: specs.TableSpec, t: str, c: str) -> Column:
    """Null-safe 'some measure differs' between the stored and the new row."""
    conds = []
    for m in spec.measures:
        if spec.name == "signals" and m == "metadata":
            conds.append(~F.col(f"{t}._meta_key").eqNullSafe(F.col(f"{c}._meta_key")))
        else:
            conds.append(~F.col(f"{t}.{m}").eqNullSafe(F.col(f"{c}.{m}")))
    out = conds[0]
    for x in conds[1:]:
        out = out | x
    return out


def merge_frames(target: DataFrame, changes: DataFrame, spec: specs.TableSpec, mode: str = "replace") -> DataFrame:
    """Merge ``changes`` (one row per key) into ``target`` rows of the same chunks.

    ``mode``:

    * ``replace``: a newer change overwrites every measure, NULLs included,
      and stamps ``updated_at``; ``id`` and ``created_at`` stay;
    * ``diff``: as replace, but a change whose measures all equal the stored
      ones (NULL-safe; NaN equals NaN, 0.0 equals -0.0) leaves the row and its
      ``updated_at`` alone;
    * ``first``: existing rows win; only new keys are inserted.

    A change without a delivery number (``_seq`` is NULL, as in files) wins over the
    stored row but keeps its number, so that later deliveries still apply.

    Returns the merged rows with ``_outcome`` (inserted, updated, unchanged or
    kept) and ``_advanced`` (the stored ``_seq`` moved although nothing visible
    changed, so the chunk still needs a rewrite).
    """
    key = list(spec.key)
    extra = hidden_columns(spec)[1:]
    tcols = spec.names + hidden_columns(spec)
    t = target.select(*tcols, F.lit(True).alias("_in_t")).alias("t")
    c = changes.select(
        *[x for x in spec.names if x in changes.columns], "_seq", "received_at", *extra, F.lit(True).alias("_in_c")
    ).alias("c")
    j = t.join(c, key, "full_outer")

    in_t = F.col("t._in_t").isNotNull()
    in_c = F.col("c._in_c").isNotNull()
    if mode == "first":
        newer = in_c & (~in_t)
    else:
        newer = in_c & (~in_t | F.col("c._seq").isNull() | (F.col("c._seq") > F.col("t._seq")))
    changed = newer & (~in_t | _differs(spec, "t", "c")) if mode == "diff" else newer

    outcome = (
        F.when(newer & ~in_t, F.lit(INSERTED))
        .when(changed, F.lit(UPDATED))
        .when(newer, F.lit(UNCHANGED))
        .otherwise(F.lit(KEPT))
    )
    cols = []
    for name in spec.names:
        if name in key:
            cols.append(F.col(name))
            continue
        new = F.col(f"c.{name}") if name in changes.columns else F.lit(None).cast(spec.dtype(name))
        old = F.col(f"t.{name}")
        if name == "created_at":
            cols.append(F.when(in_t, old).otherwise(F.col("c.received_at")).alias(name))
        elif name == "id":
            derived = ident_from(*[F.col(k) for k in key])
            cols.append(F.when(in_t, old).otherwise(F.coalesce(new, derived)).alias(name))
        elif name in spec.kept_on_match:
            cols.append(F.when(in_t, old).otherwise(new).alias(name))
        elif name == "updated_at":
            cols.append(F.when(changed, F.col("c.received_at")).otherwise(old).alias(name))
        else:
            cols.append(F.when(changed, new).otherwise(old).alias(name))
    seq = F.when(newer, F.coalesce("c._seq", "t._seq", F.lit(0))).otherwise(F.col("t._seq")).alias("_seq")
    cols.append(seq)
    for e in extra:
        cols.append(F.when(changed, F.col(f"c.{e}")).otherwise(F.col(f"t.{e}")).alias(e))
    cols.append(outcome.alias("_outcome"))
    cols.append((newer & ~changed & F.col("c._seq").isNotNull()).alias("_advanced"))
    cols.append(in_c.alias("_in_changes"))
    return j.select(*cols)
