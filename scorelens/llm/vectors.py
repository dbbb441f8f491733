"""Near-duplicate embeddings: all pairs of equal label within range, found block by block.

The vectors are laid out by label and by the nearest of some fitted centres, in parts of a bounded number
of rows. Runs of parts make up blocks of bounded size; each block is shared with all tasks in turn, and each
task compares its own vectors with it. Vectors too far from a cell's centre to be in range of any of its
members skip that cell. Comparisons are matrix products in single precision; links near the edge of the
range are verified in double precision, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scorelens.llm.components import connected_components
from scorelens.session import fresh_path, materialize

MIN_COSINE = 0.93
# Distinct vectors of a label around one centre, about, and vectors that its centres are fitted on, at most.
CELL_ROWS = 8192
CENTRE_SAMPLE = 20_000
# Vectors in one part of the table, about, and numbers in the vectors of one shared block, about.
PART_ROWS = 4096
BLOCK_VALUES = 1 << 22
# Vectors compared with a cell at once, and more than the error of a cosine in single precision.
BATCH = 256
ROUNDING = 1e-4
# Distance of two unit vectors at the edge of the range.
REACH = np.sqrt(2 - 2 * MIN_COSINE) + 1e-6


def centres(rows: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of ``count`` clusters of unit vectors."""
    count = min(count, len(rows))
    found = rows[np.random.default_rng(0).choice(len(rows), count, replace=False)]
    for _ in range(rounds if count > 1 else 0):
        nearest = np.argmax(rows @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.maximum(norms, 1e-30), found)
    return found


def links(rows: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, other) numbers of all pairs of unit vectors in range, batch by batch."""
    narrow = others.astype(np.float32)
    for begin in range(0, len(rows), BATCH):
        part = rows[begin : begin + BATCH]
        likeness = part.astype(np.float32) @ narrow.T
        row, other = np.nonzero(likeness >= MIN_COSINE - ROUNDING)
        unsure = np.flatnonzero(likeness[row, other] < MIN_COSINE + ROUNDING)
        keep = np.ones(len(row), bool)
        for some in np.array_split(unsure, len(unsure) // 50_000 + 1):
            keep[some] = np.einsum("nd,nd->n", part[row[some]], others[other[some]]) >= MIN_COSINE
        yield begin + row[keep], other[keep]


class _Cell:
    """The vectors of one label and centre in a block, with a ball that holds them."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.units = np.stack(rows["unit"].to_numpy())
        self.middle = self.units.mean(axis=0)
        self.radius = np.linalg.norm(self.units - self.middle, axis=1).max()

    def compare(self, ids: np.ndarray, units: np.ndarray) -> pd.DataFrame:
        """Per vector with a link: ``linked`` vectors in this cell, and the smallest vector its links lead to."""
        near = np.flatnonzero(np.linalg.norm(units - self.middle, axis=1) <= self.radius + REACH)
        nodes, place = np.unique(np.concatenate([ids[near], self.ids]), return_inverse=True)
        own, others = place[: len(near)], place[len(near) :]
        root = np.arange(len(nodes))
        linked = np.zeros(len(nodes), np.int64)

        def top(node: int) -> int:
            while root[node] != node:
                root[node] = root[root[node]]
                node = root[node]
            return int(node)

        for row, other in links(units[near], self.units):
            a, b = own[row], others[other]
            apart = a != b
            a, b = a[apart], b[apart]
            np.add.at(linked, a, self.copies[other[apart]])
            for pair in np.unique(root[a] * len(nodes) + root[b]).tolist():
                x, y = top(pair // len(nodes)), top(pair % len(nodes))
                root[max(x, y)] = min(x, y)
            while (root != root[root]).any():
                root = root[root]
        found = np.flatnonzero((linked > 0) | (root != np.arange(len(nodes))))
        return pd.DataFrame({"a": nodes[found], "b": nodes[root[found]], "linked": linked[found]})


def _with_cells(distinct: DataFrame) -> DataFrame:
    """Add ``cell``, the number of the nearest centre of the vector's label; small labels have one cell."""
    sizes = {r["family"]: r["count"] for r in distinct.groupBy("family").count().where(F.col("count") > CELL_ROWS).collect()}
    fitted = {}
    for family, size in sizes.items():
        place = F.xxhash64("vec_id") / F.lit(2.0**64) + 0.5
        sample = distinct.where((F.col("family") == family) & (place < CENTRE_SAMPLE / size)).select("unit").toPandas()
        fitted[family] = centres(np.stack(sample["unit"].to_numpy()), min(-(-size // CELL_ROWS), CENTRE_SAMPLE // 20))
    shared = distinct.sparkSession.sparkContext.broadcast(fitted)

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for family, part in frame.groupby("family"):
                middle = shared.value.get(family)
                cell = 0 if middle is None else np.argmax(np.stack(part["unit"].to_numpy()) @ middle.T, axis=1)
                yield part.assign(cell=cell)

    return distinct.mapInPandas(nearest, "family string, vec_id long, copies long, unit array<double>, cell int")


def _laid_out(distinct: DataFrame) -> DataFrame:
    """The vectors in order of label and cell, in numbered parts of about ``PART_ROWS`` rows."""
    cells = materialize(_with_cells(distinct), "vector-cells")
    parts = cells.repartitionByRange(-(-cells.count() // PART_ROWS) or 1, "family", "cell", "vec_id")
    return materialize(parts.withColumn("part", F.spark_partition_id()), "vector-parts")


def _blocks(parts: DataFrame) -> Iterator[tuple[int, int, str, str]]:
    """First and last part, and first and last label, of runs of parts with about ``BLOCK_VALUES`` numbers."""
    held = parts.groupBy("part").agg(
        F.sum(F.size("unit")).alias("values"), F.min("family").alias("low"), F.max("family").alias("high")
    )
    run, values = [], 0
    for row in held.orderBy("part").collect():
        if run and values + row["values"] > BLOCK_VALUES:
            yield run[0]["part"], run[-1]["part"], run[0]["low"], run[-1]["high"]
            run, values = [], 0
        run.append(row)
        values += row["values"]
    if run:
        yield run[0]["part"], run[-1]["part"], run[0]["low"], run[-1]["high"]


def _all_links(parts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``linked``: per vector and cell with links, as :meth:`_Cell.compare` finds them."""
    spark = parts.sparkSession
    schema = "a long, b long, linked long"
    path = fresh_path(spark, "vector-links")
    spark.createDataFrame([], schema).write.parquet(path)
    for first, last, low, high in _blocks(parts):
        block = parts.where(F.col("part").between(first, last)).select("family", "cell", "vec_id", "copies", "unit")
        cells: dict[str, list[_Cell]] = {}
        for (family, _), rows in block.toPandas().groupby(["family", "cell"]):
            cells.setdefault(family, []).append(_Cell(rows))
        shared = spark.sparkContext.broadcast(cells)

        def compare(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for family, rows in frame.groupby("family"):
                    ids, units = rows["vec_id"].to_numpy(), np.stack(rows["unit"].to_numpy())
                    for cell in shared.value.get(family, []):
                        yield cell.compare(ids, units)

        queries = parts.where(F.col("family").between(low, high)).select("family", "vec_id", "unit")
        queries.mapInPandas(compare, schema).write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.schema(schema).parquet(path)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is 0.93 or more. A null label, and a
    vector that is null, empty, zero or has a null or non-finite component, links with nothing. Equal vectors
    are searched for once. Vectors of different lengths are never linked.
    """
    values = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    sound = F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    largest = F.array_max(F.transform("values", F.abs))  # scaled first, so that squares neither overflow nor vanish
    rows = vectors.select("vec_id", "label", values.alias("values")).where(F.col("label").isNotNull() & sound)
    rows = rows.withColumn("largest", largest).where("largest > 0")
    rows = rows.withColumn("values", F.transform("values", lambda v: v / F.col("largest")))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, v: total + v * v))
    rows = rows.withColumn("norm", norm).select(
        F.col("vec_id").cast("long"),
        F.concat_ws("/", F.col("label").cast("string"), F.size("values")).alias("family"),
        F.transform("values", lambda v: v / F.col("norm")).alias("unit"),
    )
    rows = rows.withColumn("print_a", F.xxhash64("unit")).withColumn("print_b", F.hash("unit"))
    rows = materialize(rows, "vector-rows")
    keys = ["family", "print_a", "print_b"]
    heads = rows.groupBy(*keys).agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies"))
    heads = materialize(heads, "vector-heads")
    distinct = rows.select("vec_id", "unit").join(heads, F.col("vec_id") == F.col("head")).select(
        "family", "vec_id", "copies", "unit"
    )
    found = _all_links(_laid_out(materialize(distinct, "vector-distinct")))
    linked = found.groupBy(F.col("a").alias("head")).agg(F.sum("linked").alias("linked"))
    groups = connected_components(found).select(F.col("node").alias("head"), "component")
    heads = heads.join(linked, "head", "left").join(groups, "head", "left")
    results = rows.select("vec_id", *keys).join(heads, keys).select(
        F.col("vec_id").alias("own_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "head").alias("component"),
    )
    everything = vectors.select(F.col("vec_id").cast("long"))
    component = F.coalesce("component", "vec_id")
    return everything.join(results, F.col("vec_id") == F.col("own_id"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
