"""Keeping one current row per loan, and applying new deliveries to the loan and comparison tables.

The current row of a loan is the one with the latest reporting period, then the latest delivery
time. It is chosen with a ``max`` aggregate over a struct rather than a ranking window: the aggregate
combines map-side, so a loan delivered many times never has all its rows gathered into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.merge import KEY

ORDER = ["reporting_period", "delivered_at"]

# Size of the bitmap that marks keys, 16 MB, and of each of the pieces it is kept in.
KEY_BITS = 1 << 27
PIECE_BITS = 1 << 15


def split_by_keys(rows: DataFrame, others: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be one of ``others``, and the rows whose key certainly is not.

    The keys of ``others`` are marked by hash in a bitmap of fixed size that every task gets, so no row is
    shuffled. Different keys may share a mark, so the first part can also hold rows of a few other keys.
    """
    place = lambda of: F.pmod(F.xxhash64(F.col(key).cast(of)), F.lit(KEY_BITS))
    kind = rows.schema[key].dataType
    piece, bit = F.expr(f"_place DIV {PIECE_BITS}"), F.col("_place") % PIECE_BITS
    marks = others.select(place(kind).alias("_place")).groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (piece == F.col("_piece")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    placed = rows.withColumn("_place", place(kind))
    return tuple(placed.join(F.broadcast(marks), marked, how).drop("_place") for how in ("left_semi", "left_anti"))


def current_rows(df: DataFrame, key: str = KEY, order: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values; identical repeats collapse.

    Rows tied on every ordering column are usually exact repeats; when they differ, the greatest
    whole row (columns compared in table order, NULL lowest) is kept, so the choice is repeatable.
    """
    order = order or ORDER
    ranked = [*order, *[c for c in df.columns if c not in (key, *order)]]
    best = df.groupBy(key).agg(F.max(F.struct(*ranked)).alias("_row"))
    return best.select(*[key if c == key else F.col("_row")[c].alias(c) for c in df.columns])


def snapshot_upsert(existing: DataFrame, delivered: DataFrame, key: str = KEY) -> DataFrame:
    """The loan table after a delivery: per loan, the latest row among its existing and new rows.

    Loans absent from the delivery keep their latest existing row; new loans are inserted. Applying
    the same delivery again gives the same table.
    """
    return current_rows(existing.unionByName(delivered.select(*existing.columns)), key)


def snapshot_update(current: DataFrame, delivered: DataFrame, key: str = KEY) -> DataFrame:
    """``snapshot_upsert`` for a table that has one row per loan already: only loans of the delivery are shuffled."""
    touched, rest = split_by_keys(current, delivered, key)
    return rest.unionByName(snapshot_upsert(touched, delivered, key))


def upsert_counts(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Loans inserted, updated (row changed) and unchanged between two one-row-per-loan tables."""
    cols = after.columns
    old = before.select(key, F.struct(*[F.col(c) for c in cols]).alias("_old"))
    new = after.select(key, F.struct(*[F.col(c) for c in cols]).alias("_new"))
    j = new.join(old, key, "left")
    return j.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("updated"),
        F.count_if(F.col("_old").eqNullSafe(F.col("_new"))).alias("unchanged"),
    )


def comparison_upsert(
    existing: DataFrame, batch: DataFrame, batch_time: datetime, key: str = "loan_identifier"
) -> DataFrame:
    """Merge valid batch comparison rows into the comparison table.

    A loan in the batch takes the batch row with ``updated_at`` = batch time, keeping the existing
    ``created_at`` if it had one; a loan only in the table is unchanged. Applying the same batch twice
    gives the same table except ``updated_at``.
    """
    cols = existing.columns
    ts = F.lit(batch_time).cast("timestamp")
    touched, rest = split_by_keys(existing, batch, key)
    kept = rest.select(*cols).unionByName(touched.join(batch.select(key), key, "left_anti").select(*cols))
    created = touched.select(key, F.col("created_at").alias("_created"))
    changed = (
        batch.join(created, key, "left")
        .withColumn("created_at", F.coalesce(F.col("_created"), ts))
        .withColumn("updated_at", ts)
        .select(*cols)
    )
    return kept.unionByName(changed)


def comparison_upsert_counts(existing: DataFrame, batch: DataFrame, key: str = "loan_identifier") -> DataFrame:
    """Loans inserted (new), updated (in both) and unchanged (table only) by a comparison upsert."""
    touched, rest = split_by_keys(existing.select(key).withColumn("_e", F.lit(True)), batch, key)
    b = batch.select(key).withColumn("_b", F.lit(True))
    j = touched.join(b, key, "full").unionByName(rest, allowMissingColumns=True)
    return j.agg(
        F.count_if(F.col("_e").isNull()).alias("inserted"),
        F.count_if(F.col("_e") & F.col("_b")).alias("updated"),
        F.count_if(F.col("_b").isNull()).alias("unchanged"),
    )


def _agreed_latest(rows: DataFrame, columns: list[str], name: str, key: str = KEY) -> DataFrame:
    """Per loan its latest row as a struct, for loans whose latest rows agree in all ``columns``."""
    row = F.struct(*columns)
    deliveries = rows.groupBy(key, *ORDER).agg(F.min(row).alias("least"), F.max(row).alias("most"))
    latest = deliveries.groupBy(key).agg(F.max(F.struct(*ORDER, "least", "most")).alias("latest"))
    same = F.col("latest.least").eqNullSafe(F.col("latest.most"))
    return latest.where(same).select(key, F.col("latest.least").alias(name))


def field_changes(before: DataFrame, delivered: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """How many loans' values a delivery changes, fills or empties, one row per column.

    Compared are loans with rows on both sides whose latest rows agree on each side. Rows on file of other
    loans are left out before anything is shuffled.
    """
    known, _ = split_by_keys(before, delivered, key)
    pairs = _agreed_latest(known, columns, "old", key).join(_agreed_latest(delivered, columns, "new", key), key)
    kinds = {
        "changed": lambda old, new: old != new,
        "filled": lambda old, new: old.isNull() & new.isNotNull(),
        "emptied": lambda old, new: old.isNotNull() & new.isNull(),
    }
    counts = [
        F.struct(*[F.count_if(test(F.col(f"old.{c}"), F.col(f"new.{c}"))).alias(kind) for kind, test in kinds.items()]).alias(c)
        for c in columns
    ]
    totals = pairs.agg(F.count(F.lit(1)).alias("loans_compared"), *counts)
    rows = [F.struct(F.lit(c).alias("column_name"), "loans_compared", *[f"{c}.{kind}" for kind in kinds]) for c in columns]
    return totals.select(F.inline(F.array(*rows)))
