"""Shards of bounded size by extendible hashing.

A row's hash decides its shard. The directory is indexed by the first bits of the hash; a bucket that
holds too many bytes is split on the next bit, and only such buckets are, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scorelens.session import materialize

MAX_SHARD_BYTES = 4 << 20
# Bits by which the directory grows at a time, and bits of the hash in all.
STEP = 12
HASH_BITS = 60


def _first_bits(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, HASH_BITS - bits)


def directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Buckets of rows ``hashed`` (``HASH_BITS`` bits) and ``bytes``: depth, prefix and bytes of each.

    Each round sums the bytes under every prefix that is up to ``STEP`` bits longer, from one aggregation
    of the rows, and takes the shortest prefixes that fit. Only rows of buckets still too large go on. A
    bucket that never fits, because one row or rows with equal hashes exceed the limit, keeps all bits.
    """
    found = None
    for depth in range(0, HASH_BITS, STEP):
        deepest = depth + STEP
        fine = sizes.groupBy(_first_bits(F.col("hashed"), deepest).alias("fine")).agg(F.sum("bytes").alias("bytes"))
        fine = materialize(fine, "shard-sizes")
        levels = fine.withColumn("depth", F.explode(F.sequence(F.lit(depth if depth == 0 else depth + 1), F.lit(deepest))))
        prefix = F.expr(f"shiftrightunsigned(fine, {deepest} - depth)")
        totals = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"))
        last = deepest == HASH_BITS
        fits = F.col("bytes") <= max_bytes
        # A bucket is where its bytes fit and those of the bucket it was split from don't.
        parents = totals.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        top = F.col("depth") == (0 if depth == 0 else depth + 1)
        children = totals.withColumn("parent", F.shiftrightunsigned("prefix", 1))
        split = children.join(parents, ["depth", "parent"], "left_semi").unionByName(children.where(top))
        ready = fits | F.lit(last) & (F.col("depth") == deepest)
        level = materialize(split.select("depth", "prefix", "bytes").withColumn("ready", ready), "shard-buckets")
        buckets = level.where("ready").drop("ready")
        found = buckets if found is None else found.unionByName(buckets)
        large = level.where(~F.col("ready") & (F.col("depth") == deepest)).select(F.col("prefix").alias("large"))
        if last or large.isEmpty():
            break
        sizes = sizes.join(large, _first_bits(F.col("hashed"), deepest) == F.col("large"), "left_semi")
    return found


def assign_shards(rows: DataFrame, keys: list[str], size: Column, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (its hash prefix in binary, empty for a single shard) and ``shard_bytes`` to all rows.

    ``size`` is a row's bytes; null counts as 0. The first 30 bits of the hash come from ``keys``. The others
    also depend on the row's place in the table, so a repeated key that exceeds a shard is still divided.
    A row larger than ``max_bytes`` ends up in a shard of its own. An empty table gives an empty table.
    """
    half = HASH_BITS // 2
    by_key = F.shiftrightunsigned(F.xxhash64(*keys), 64 - half)
    by_row = F.shiftrightunsigned(F.xxhash64(*keys, F.monotonically_increasing_id()), 64 - half)
    hashed = rows.withColumn("hashed", F.shiftleft(by_key, half).bitwiseOR(by_row))
    measured = hashed.select("hashed", F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    buckets = materialize(directory(materialize(measured, "shard-rows"), max_bytes), "shard-directory")
    deepest = buckets.agg(F.max("depth")).first()[0] or 0
    return _look_up(hashed, buckets, range(STEP, max(deepest, 1) + STEP, STEP)).drop("hashed")


def _look_up(hashed: DataFrame, buckets: DataFrame, levels: range) -> DataFrame:
    """Join each row to the one bucket whose prefix its hash begins with.

    As in any extendible directory, a shallow bucket is entered under all longer prefixes that begin with
    its own; the entries go up to the next multiple of ``STEP`` bits, one join for each.
    """
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    shard, size = F.lit(None).cast("string"), F.lit(None).cast("long")
    for bits in levels:
        covers = F.expr(f"sequence(shiftleft(prefix, {bits} - depth), shiftleft(prefix + 1, {bits} - depth) - 1)")
        lowest = 0 if bits == STEP else bits - STEP + 1
        entries = buckets.where(F.col("depth").between(lowest, bits)).select(
            F.explode(covers).alias(f"entry{bits}"), name.alias(f"shard{bits}"), F.col("bytes").alias(f"bytes{bits}")
        )
        hashed = hashed.join(entries, _first_bits(F.col("hashed"), bits) == F.col(f"entry{bits}"), "left")
        shard, size = F.coalesce(shard, F.col(f"shard{bits}")), F.coalesce(size, F.col(f"bytes{bits}"))
    extra = [f"{part}{bits}" for bits in levels for part in ("entry", "shard", "bytes")]
    return hashed.withColumn("shard", shard).withColumn("shard_bytes", size).drop(*extra)
