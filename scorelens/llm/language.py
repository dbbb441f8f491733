"""Language identification with a sparse multinomial model on TF-IDF character n-grams.

Lower-cased runs of one to three characters are hashed to ``N_FEATURES`` numbers. Their document
frequencies come from every document that may be learnt from; the weights are trained on a bounded,
repeatable sample per language with FTRL and elastic-net penalties, and part of that sample is held
back to calibrate the probabilities with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from scorelens.llm import text_arrays as ta
from scorelens.llm.linear import Ftrl, probabilities, temperature

UNDETERMINED = "und"
N_FEATURES = 1 << 15
MAX_N = 3
# Different labelled texts that the model is trained on, about: per language, and in all. Every language is
# learnt; with more than 20 of them, each gets an equal part of the whole.
SAMPLE_PER_LANGUAGE = 1200
SAMPLE = 24_000
# Characters handled at once; the n-grams of a longer text are summed over pieces.
PIECE = 1 << 19


def ngram_numbers(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all character n-grams of the whole text, piece by piece."""
    text = " " + text.lower() + " "
    for begin in range(0, len(text), PIECE):
        piece = text[max(0, begin - MAX_N + 1) : begin + PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        fresh = min(begin, MAX_N - 1)  # characters repeated from the piece before
        rolled = np.zeros(len(codes), np.uint32)
        for n in range(1, MAX_N + 1):
            if len(codes) < n:
                break
            rolled = rolled[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            ends = rolled[max(0, fresh - n + 1) :]
            yield (ends * np.uint32(0x9E3779B1)) >> np.uint32(32 - N_FEATURES.bit_length() + 1)


def _counts(text: str) -> np.ndarray:
    return sum((np.bincount(f, minlength=N_FEATURES) for f in ngram_numbers(text)), np.zeros(N_FEATURES, np.int64))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Calibrated weights; ``weights`` already hold the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for features in ngram_numbers(text):
            hits = np.bincount(features, minlength=N_FEATURES)
            total += hits @ self.weights
            count += len(features)
        return total / max(count, 1) + self.bias


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the documents each n-gram feature occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(N_FEATURES + 1, np.int64)
        for batch in ta.portions(batches, 0):
            for text in batch.column(0).to_pylist():
                found[:-1] += _counts(text) > 0
                found[-1] += 1
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["feature", "docs"])

    counted = docs.select("text").mapInArrow(count, "feature long, docs long")
    table = counted.groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()  # one row per feature
    found = np.zeros(N_FEATURES + 1, np.int64)
    found[table["feature"].to_numpy(int)] = table["docs"].to_numpy(int)
    return found[:-1], int(found[-1])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of the given rows; None if no row has both and a letter in it.

    The sample takes texts by their hash, so it does not depend on the order of the rows, and a text that
    many rows repeat is learnt once per language.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")
    sizes = labelled.groupBy("lang").agg(texts).collect()  # one row per language
    if not sizes:
        return None
    languages = sorted(row["lang"] for row in sizes)
    frequencies, n_docs = _document_frequencies(labelled)
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 1

    wanted = min(SAMPLE_PER_LANGUAGE, SAMPLE / len(languages))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], wanted / r["texts"])])
    place = (F.xxhash64("text") / F.lit(2.0**64)) + 0.5
    sample = labelled.withColumn("place", place).where(F.col("place") < share[F.col("lang")])
    sample = sample.dropDuplicates(["lang", "place"]).select("text", "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, 0):
            rows = [(t, lang) for t, lang in zip(*(c.to_pylist() for c in batch.columns)) if _has_letter(t)]
            counts = [_counts(t) for t, _ in rows]
            seen = [np.flatnonzero(c) for c in counts]
            values = [(c[s] / c.sum()).astype(np.float32) for c, s in zip(counts, seen)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for _, lang in rows], pa.string()),
                    pa.array([s.astype(np.int32).tobytes() for s in seen], pa.binary()),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                ],
                names=["lang", "seen", "share"],
            )

    rows = sample.mapInArrow(features, "lang string, seen binary, share binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["seen"]), bytes(r["share"])))
    vectors = []
    for row in rows:
        seen = np.frombuffer(row["seen"], np.int32)
        vectors.append((seen, np.frombuffer(row["share"], np.float32) * idf[seen]))
    labels = np.array([languages.index(r["lang"]) for r in rows])
    if len(languages) == 1:
        return LanguageModel(languages, np.zeros((N_FEATURES, 1)), np.full(1, 30.0))

    held_back = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~held_back)
    weights, bias = Ftrl(alpha=2.0, l1=1e-4, l2=1e-4, epochs=3).fit(
        [vectors[i] for i in fitted], np.eye(len(languages))[labels[fitted]], N_FEATURES
    )
    scores = np.array([v @ weights[s] + bias for s, v in (vectors[i] for i in np.flatnonzero(held_back))])
    divisor = temperature(scores, labels[held_back])
    return LanguageModel(languages, weights * idf[:, None] / divisor, bias / divisor)


def predict(docs: DataFrame, model: LanguageModel | None, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns of every row of ``docs`` plus ``lang_pred`` and its probability ``score``.

    Null texts and texts without a letter get ``und`` with score 0, as does every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*keep, "lang_pred", "score"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in ta.portions(batches, len(names) - 2):
            found, scores = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                if model is None or not _has_letter(text):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = probabilities(model.score(text)) if len(model.languages) > 1 else np.ones(1)
                best = int(np.argmax(chances))
                found.append(model.languages[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=names,
            )

    narrow = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("string").alias("whole text"))
    added = [T.StructField(name, kind) for name, kind in [("lang_pred", T.StringType()), ("score", T.DoubleType())]]
    return narrow.mapInArrow(label, T.StructType([*narrow.schema.fields[:-1], *added]))
