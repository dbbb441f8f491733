"""Pack documents into training sequences by the sum-of-squares rule.

Open sequences are counted by how many tokens still fit. A piece goes where the sum of the squares of
those counts becomes smallest, which keeps gaps of every size in stock and so wastes little. Deciding
needs the counts only, one for each gap. Pieces are dealt to groups of bounded size that are packed in
parallel; sequences that stay partly filled are packed once more, as if they were pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scorelens.llm import text_arrays as ta
from scorelens.llm.bpe import codec
from scorelens.session import materialize

MAX_TOKENS = 2048
END_OF_TEXT = 0
# Pieces that are packed together, about.
GROUP_ROWS = 16_384

_END = np.array([END_OF_TEXT], "<u4").tobytes()


def token_pieces(docs: DataFrame, path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.

    A document is its ids and one closing id, cut after every ``max_tokens`` ids. Null text counts as
    empty, so every row gives at least one piece.
    """
    step = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in ta.portions(batches, 1):
            row, piece, length, crc = [], [], [], []
            for at, ids in enumerate(own.encode(batch.column(1)).to_pylist()):
                ids += _END
                for number, begin in enumerate(range(0, len(ids), step)):
                    part = ids[begin : begin + step]
                    row.append(at)
                    piece.append(number)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            pieces = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(pieces),
                    pa.array(pieces.astype(np.int64) * max_tokens),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; pieces are placed from the longest to the shortest."""
    counts = np.zeros(capacity + 1, np.int64)  # open bins by gap; 0 and capacity stay uncounted
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        # Moving one bin from gap g to g - size changes the sum by 2 * (n[g - size] - n[g] + 1).
        change = counts[: capacity + 1 - size] - counts[size:] + 1
        change[0] = -counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        new = counts[capacity - size] + (size < capacity)
        if change[best] <= new:
            gap = best + size
            chosen = stacks[gap].pop()
            counts[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        bins[at], offsets[at] = chosen, capacity - gap
        if gap > size:
            stacks[gap - size].append(chosen)
            counts[gap - size] += 1
    return bins, offsets


def _pack_groups(rows: DataFrame, capacity: int) -> DataFrame:
    """Add ``bin`` and ``place`` to rows with ``length``, each ``pack`` on its own."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(list(keys), kind="stable")
        bins, places = sum_of_squares(frame["length"].to_numpy(np.int64), capacity)
        return frame.assign(bin=bins, place=places)

    keys = [c for c in rows.columns if c != "pack"]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields]
    return rows.groupBy("pack").applyInPandas(pack, ", ".join([*fields, "bin long", "place long"]))


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of :func:`token_pieces`.

    Pieces lie in their sequence without gaps from offset 0. Equal rows are packed one by one. An empty
    table gives an empty table.
    """
    pieces = materialize(pieces, "packing-pieces")
    full = pieces.where(F.col("length") == max_tokens)
    part = pieces.where(F.col("length") < max_tokens)
    groups = max(1, round(part.count() / GROUP_ROWS))
    dealt = part.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    first = materialize(_pack_groups(dealt, max_tokens), "packing-first")

    # Sequences of the first pass, packed again by how much they hold.
    held = first.groupBy("pack", "bin").agg(F.sum("length").alias("length"))
    held = held.withColumnRenamed("pack", "part")
    open_bins = held.where(F.col("length") < max_tokens)
    spread = F.lit(max(1, groups // 16))
    again = _pack_groups(
        open_bins.withColumnRenamed("bin", "inner").withColumn("pack", F.pmod(F.xxhash64("part", "inner"), spread).cast("int")),
        max_tokens,
    ).select(
        F.col("part").alias("pack"), F.col("inner").alias("bin"), F.col("pack").alias("outer"), F.col("bin").alias("again"), F.col("place").alias("shift")
    )
    wide = F.lit(1 << 31)
    packed = first.join(again, ["pack", "bin"], "left").select(
        *pieces.columns,
        F.when(F.col("again").isNull(), 3 * (F.col("pack") * wide + F.col("bin")))
        .otherwise(3 * (F.col("outer") * wide + F.col("again")) + 1)
        .alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
    alone = full.select(
        *pieces.columns, (3 * F.monotonically_increasing_id() + 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(alone)
