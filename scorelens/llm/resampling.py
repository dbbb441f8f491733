"""Importance resampling of documents towards a target distribution.

Word n-grams are hashed to ``BUCKETS`` numbers. What a bucket's share in the target texts gains over its
share in the documents is one entry of an array, and a document weighs the sum over its n-grams. Seeded
Gumbel noise turns the highest weights into a draw without replacement. The draw is ordered by a
distributed radix sort: each pass counts one digit of the key per block of rows, adds the counts up to the
first place of every digit in every block, and moves each row there without changing the order of equals.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.window import Window

from scorelens.llm import text_arrays as ta
from scorelens.session import materialize

BUCKETS = 10_000
# Longest n-gram, in words.
LONGEST = 3
SEED = 42
# Shorter documents are never drawn.
MIN_WORDS = 20
# Bits of the key sorted by in one pass, and of the number of rows in one block.
DIGIT_BITS = 8
BLOCK_BITS = 12

# Bytes of a word that are read for all words at once; longer words are read alone.
_SHORT = 48
_FULL = np.uint32(0xFFFFFFFF)


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32 register."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_CRC = _crc_steps()


def _read(register: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 registers after each has also read its range of bytes."""
    register = register.copy()
    sizes = ends - starts
    for i in np.flatnonzero(sizes > _SHORT):
        register[i] = zlib.crc32(data[starts[i] : ends[i]], int(register[i] ^ _FULL)) ^ int(_FULL)
    live, step = np.flatnonzero(sizes <= _SHORT), 0
    while len(live := live[sizes[live] > step]):
        held = register[live]
        register[live] = _CRC[(held ^ data[starts[live] + step]) & 0xFF] ^ held >> 8
        step += 1
    return register


def _features(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per row of a block, then row and bucket of each n-gram."""
    found = ta.words(block, ta.PUNCTUATION, lower=True)
    data = ta.LOWER[block.data]
    first = np.arange(len(found.row))
    register = _read(np.full(len(first), _FULL), data, found.starts, found.ends)
    rows, buckets = [found.row], [(register ^ _FULL) % BUCKETS]
    for size in range(2, LONGEST + 1):
        inside = first + size <= len(found.row)
        inside[inside] = found.row[first[inside]] == found.row[first[inside] + size - 1]
        first, register = first[inside], register[inside]
        register = _CRC[(register ^ ord(" ")) & 0xFF] ^ register >> 8
        last = first + size - 1
        register = _read(register, data, found.starts[last], found.ends[last])
        rows.append(found.row[first])
        buckets.append((register ^ _FULL) % BUCKETS)
    return np.bincount(found.row, minlength=block.rows), np.concatenate(rows), np.concatenate(buckets)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in ta.portions(batches, 0):
            for block in ta.blocks(batch.column(0)):
                total += np.bincount(_features(block)[2], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of a bucket's smoothed share in the target over that in the documents."""
    source_size, target_size = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * source_size / ((s + 1.0) * target_size)))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        np.int64,
    )


def _noise(doc_id: Column) -> Column:
    """Gumbel noise in thousandths that depends on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, ``n_words``, ``n_features``, ``weight`` and noisy ``score`` of every row of ``docs``.

    ``target`` has the texts to come close to. Null and empty texts have no n-grams and weigh 0. Both tables
    may be empty: counts are smoothed.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, 1):
            parts = []
            for block in ta.blocks(batch.column(1)):
                n_words, row, bucket = _features(block)
                sums = np.bincount(row, gains[bucket], minlength=block.rows)
                parts.append((n_words, np.bincount(row, minlength=block.rows), sums))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weighed = narrow.mapInArrow(weigh, ", ".join(f"{name} long" for name in names))
    return weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id")))


def _unsigned(column: Column, low: int, high: int) -> Column:
    """The key as a non-negative number, or as 64 bits in unsigned order if it spans more."""
    return column - F.lit(low) if high - low < 1 << 63 else column.bitwiseXOR(F.lit(-(1 << 63)))


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``place`` and ``rank`` of every row in ascending order of the keys, the first key counting most.

    ``rows`` has non-null long ``keys`` and ``place``, a non-negative number unique to each row, which also
    decides between rows with equal keys. It must be a stored table, since it is read once for each pass.
    Digits run from the last key's lowest to the first key's highest; the number of passes grows with the
    logarithm of the keys' range.
    """
    bounds = rows.agg(*[f(key).alias(f"{f.__name__} {key}") for key in keys for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return rows.select("place", F.lit(1).cast("long").alias("rank"))
    ranges = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(len(keys))]
    state = rows.select(
        "place",
        F.col("place").alias("now"),
        *[_unsigned(F.col(key), *span).alias(f"key{i}") for i, (key, span) in enumerate(zip(keys, ranges))],
    )
    within = Window.partitionBy("digit", "block").orderBy("now")
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = [(i, s) for i, (low, high) in enumerate(ranges) for s in reversed(range(0, (high - low).bit_length(), DIGIT_BITS))]
    for key, shift in reversed(shifts or [(0, 0)]):
        digit = F.shiftrightunsigned(f"key{key}", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        state = state.withColumn("digit", digit).withColumn("block", F.shiftright("now", BLOCK_BITS))
        cells = materialize(state.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n")), "radix-counts")
        totals = cells.groupBy("digit").agg(F.sum("n").alias("n")).orderBy("digit").collect()  # a row for each digit
        ends = np.cumsum([row["n"] for row in totals]).tolist()
        starts = F.create_map(*[F.lit(v) for row, end in zip(totals, ends) for v in (row["digit"], end - row["n"])])
        offsets = cells.select(
            "digit", "block", (starts[F.col("digit")] + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("offset")
        )
        moved = state.withColumn("order", F.row_number().over(within)).join(offsets, ["digit", "block"])
        now = (F.col("offset") + F.col("order") - 1).alias("now")
        state = materialize(moved.select("place", now, *[f"key{i}" for i in range(len(keys))]), "radix-pass")
    return state.select("place", (F.col("now") + 1).alias("rank"))


def draw(scored: DataFrame, percent: int) -> DataFrame:
    """The rows of ``scored`` with their ``rank`` in a draw of ``percent`` of those long enough; else null.

    Highest scores come first, ties go to the smaller doc_id, and null ids come last. Rows that are equal in
    both get ranks of their own.
    """
    rows = materialize(scored.withColumn("place", F.monotonically_increasing_id()), "importance")
    fit = rows.where(F.col("n_words") >= MIN_WORDS)
    drawn = fit.count() * percent // 100
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    ranks = radix_ranks(fit.select("place", (-F.col("score")).alias("lowness"), last.alias("id")), ["lowness", "id"])
    return rows.join(ranks.where(F.col("rank") <= drawn), "place", "left").drop("place")
