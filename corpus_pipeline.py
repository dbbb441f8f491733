"""Prepare a corpus for training: filter, deduplicate, redact and pack documents.

Each stage takes (session, documents, data folder) and works on all that the stage before it kept. Its
result is written to the shared checkpoint folder and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelens.llm import ngram_join, packing, pii, quality, toxicity
from scorelens.llm.queries import vocabulary
from scorelens.session import materialize
from scorelens.sources.tables import read_table

ROW = "row number"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW`` number, written so that each row has the same number in every scan."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; each row is judged by itself, whatever its id."""
    rows = _numbered(docs)
    kept = quality.quality_verdicts(rows.withColumn("doc_id", F.col(ROW))).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the model learns from the labelled ones among ``docs``."""
    model = toxicity.train(toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return toxicity.score(docs, model, {"document": F.struct("*")}).where("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id; null ids come last."""
    rows = _numbered(docs)
    groups = ngram_join.similar_documents(rows.withColumn("doc_id", F.col(ROW)))
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    clean = pii.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece with its place."""
    return packing.pack(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
