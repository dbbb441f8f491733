"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

Single words, neighbouring pairs and pairs with one word between them are hashed to ``N_FEATURES``
numbers; a text's features are the distinct ones it holds. FTRL-proximal with per-weight rates and an
L1 penalty leaves few non-zero weights, which are broadcast to score every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from scorelens.llm import text_arrays as ta
from scorelens.llm.linear import Ftrl, probabilities

N_FEATURES = 1 << 20
# Labelled documents of each class that the model is trained on, about.
SAMPLE_PER_LABEL = 3000
# A text with this score or more counts as toxic.
THRESHOLD = 0.3

# Words are runs of letters, digits and non-ASCII bytes.
_SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _features(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word, pair and skip pair of a block."""
    found = ta.words(block, _SEPARATORS, lower=True)
    rows, hashes = [found.row], [found.hashes]
    for gap in (1, 2):
        same = np.flatnonzero(found.row[:-gap] == found.row[gap:]) if len(found.row) > gap else np.zeros(0, int)
        rows.append(found.row[same])
        hashes.append(ta.mix(found.hashes[same] * np.uint64(2 * gap + 1) + found.hashes[same + gap]))
    return np.concatenate(rows), (np.concatenate(hashes) % np.uint64(N_FEATURES)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The non-zero weights: their feature numbers, values and the bias."""

    features: np.ndarray
    values: np.ndarray
    bias: float


def train(labelled: DataFrame) -> ToxicityModel | None:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1); None unless both labels occur.

    If the rows are a sample, ``sampled`` is the share of their label that was drawn. The bias is corrected
    by it, so that scores follow the label's frequency in the whole table, however large that is.
    """
    sampled = F.col("sampled") if "sampled" in labelled.columns else F.lit(1.0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, 0):
            held = []
            for block in ta.blocks(batch.column(0)):
                row, feature = _features(block)
                keys = np.unique(row * N_FEATURES + feature)
                ends = np.searchsorted(keys, np.arange(1, block.rows) * N_FEATURES)
                held += [part.astype(np.int32).tobytes() for part in np.split(keys % N_FEATURES, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.binary()), *batch.columns[1:]], names=["held", "toxic", "sampled"]
            )

    rows = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int"), sampled.alias("sampled")).mapInArrow(
        extract, "held binary, toxic int, sampled double"
    ).collect()
    shares = {row["toxic"]: row["sampled"] for row in rows}
    if len(shares) < 2:
        return None
    rows.sort(key=lambda r: (r["toxic"], bytes(r["held"])))
    vectors = [np.frombuffer(r["held"], np.int32) for r in rows]
    targets = np.array([[float(r["toxic"])] for r in rows])
    weights, bias = Ftrl(alpha=0.1, l1=1.0, l2=0.1, epochs=3).fit(
        [(v, np.ones(len(v))) for v in vectors], targets, N_FEATURES
    )
    kept = np.flatnonzero(weights[:, 0])
    return ToxicityModel(kept, weights[kept, 0], float(bias[0] - np.log(shares[1] / shares[0])))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a repeatable sample of labelled documents, about ``SAMPLE_PER_LABEL`` of each label.

    ``sampled`` is the share of the label's documents that was drawn. Labels other than 0 and 1, and labels
    without a document, are ignored. The sampled labels are few
    by construction, so they are broadcast and no text is shuffled.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    shares = {toxic: min(1.0, SAMPLE_PER_LABEL / sizes.get(toxic, 1)) for toxic in (0, 1)}
    labels = labels.withColumn("sampled", F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return docs.select("doc_id", "text").join(F.broadcast(labels.where((place < F.col("sampled")) | (F.col("sampled") == 1))), "doc_id").drop("doc_id")


def score(docs: DataFrame, model: ToxicityModel | None, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns of every row of ``docs`` plus ``score`` and ``predicted`` (1 from 0.3 on).

    Null text scores like empty text, by the bias alone; without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*keep, "score", "predicted"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.zeros(N_FEATURES)
        if model is not None:
            weights[model.features] = model.values
        for batch in ta.portions(batches, len(names) - 2):
            scores = [np.zeros(0)]
            for block in ta.blocks(batch.column(batch.num_columns - 1)):
                row, feature = _features(block)
                counts = weights[feature] != 0
                held = np.unique(row[counts] * N_FEATURES + feature[counts])
                sums = np.bincount(held // N_FEATURES, weights[held % N_FEATURES], minlength=block.rows)
                scores.append(sums)
            total = np.concatenate(scores)
            chance = np.zeros(len(total)) if model is None else probabilities((total + model.bias)[:, None])[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(chance), pa.array((chance >= THRESHOLD).astype(np.int32))],
                names=names,
            )

    narrow = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("string").alias("whole text"))
    added = [T.StructField(name, kind) for name, kind in [("score", T.DoubleType()), ("predicted", T.IntegerType())]]
    return narrow.mapInArrow(measure, T.StructType([*narrow.schema.fields[:-1], *added]))
