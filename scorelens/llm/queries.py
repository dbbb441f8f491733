"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes a session and the folder that holds the tables as Parquet, and returns one row per
row of its table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorelens.llm import (
    bpe,
    language,
    licenses,
    ngram_join,
    packing,
    pii,
    quality,
    resampling,
    sharding,
    toxicity,
    vectors,
    warc,
)
from scorelens.session import fresh_path
from scorelens.sources.tables import read_table


def vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score.

    A third of the documents is never learnt from, so that accuracy can be measured on it.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity: doc_id, held_out, score, predicted.

    A quarter of the labels is never learnt from, so that accuracy can be measured on it.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = _fold(4) == 2
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~held_out)))
    return toxicity.score(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: counts over its text, whether fixed rules fail it, and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents")).drop("distance")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, a digest of the base kinds' spans, all spans."""
    found = pii.with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"), "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in pii.BASE_KINDS],
        F.sha2(pii.listed(F.col("found"), pii.BASE_KINDS), 256).alias("base_sha256"),
        pii.listed(F.col("found")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the ids and of the decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary())
    return bpe.decode(encoded, vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece with its place."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, vocabulary()))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard of bounded size: doc_id, shard, shard_bytes."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, ["doc_id"], F.octet_length("text")).select("doc_id", "shard", "shard_bytes")


def document_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by shared five-word shingles: doc_id, n_shingles, component_id."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate embeddings of the same label: vec_id, n_links, component_id, kept."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index them by URL, find each one in the index and read its record back."""
    pages = read_table(spark, data_dir, "pages")
    folder = fresh_path(spark, "archives")
    captures = warc.write_archives(pages, folder)
    index = warc.write_index(captures, folder)
    found = warc.look_up(captures.select("key", "page_id"), index, folder)
    return warc.read_records(found, folder).drop("payload")


# Phrases whose places are counted in every document.
COUNTED_PHRASES = ["mit license", "apache license", "general public license"]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licences in every document: places of the counted phrases, their labels, all labels, best score."""
    found = licenses.scan(read_table(spark, data_dir, "documents"), {"doc_id": F.col("doc_id")})
    counted = F.filter("found", lambda entry: entry["phrase"].isin(COUNTED_PHRASES))
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(entries["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(counted["start"]).alias("first_word"),
        F.array_max(counted["start"]).alias("last_word"),
        labels(counted).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of the documents nearest to the benchmark's texts: each document's score and rank."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    drawn = resampling.draw(resampling.importance(docs, target), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
