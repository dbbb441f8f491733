"""Whole jobs: the loan-score merge, publishing the comparison table, and the end-to-end run."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.expressions import in_range, status_is_delinquent, status_is_whole
from scorelens.operators import comparison as CT
from scorelens.operators import merge as M
from scorelens.plans import analysis, deliveries
from scorelens.schemas import COMPARISON_COLUMNS, COMPARISON_TABLE
from scorelens.session import fresh_path
from scorelens.sources import archives, jdbc
from scorelens.sources import delimited as D
from scorelens.sources import parquet as PQ
from scorelens.sources import tables

PREVIEW_COLUMNS = ["loan_identifier", "original_interest_rate", "original_upb", "vs4_trimerge", "vs4_current_method"]


@dataclass
class MergeReport:
    loan_rows: int
    score_rows: int
    merged_rows: int
    match_rate: float
    preview: list[dict] = field(default_factory=list)


def run_loan_score_merge(
    loans: DataFrame, scores: DataFrame, glossary: DataFrame, output: str, files: int | None = None
) -> MergeReport:
    """Name loan columns from the glossary, join scores on the loan key, write the merged dataset.

    The report's counts and the top-5 preview are read from the written dataset.
    """
    spark = loans.sparkSession
    names = M.glossary_names(glossary)
    merged = M.loan_score_join(M.glossary_rename(loans, names), scores, loan_key=names[0])
    PQ.write_dataset(merged, output, files)
    written = spark.read.parquet(output)
    # Counts of Parquet inputs and of the written dataset come from file metadata and one narrow scan.
    m = written.agg(F.count(F.lit(1)).alias("rows"), F.count(M.SCORE_KEY).alias("matches")).first()
    rate = 100.0 * m["matches"] / m["rows"] if m["rows"] else 0.0
    preview = M.merged_preview(written, PREVIEW_COLUMNS).collect()
    return MergeReport(loans.count(), scores.count(), m["rows"], rate, [r.asDict() for r in preview])


def loan_score_merge(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The merged dataset, written as Parquet and read back."""
    output = output or fresh_path(spark, "merged")
    run_loan_score_merge(
        tables.loans(spark, data_dir), tables.scores(spark, data_dir), tables.glossary(spark, data_dir), output
    )
    return spark.read.parquet(output)


def build_and_publish(
    loans: DataFrame,
    scores: DataFrame,
    root: str,
    database: str = "scorelens",
    table: str = "credit_score_comparison",
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the comparison table, quarantine rejected candidates, lay the table out and publish it.

    ``root/quarantine`` receives rejected candidates with the rules they break; ``root/table`` a new version
    of the valid rows, laid out by quarter, FICO and VS4. The catalog's table and its two views then change to
    that version in one step.
    """
    valid, rejected = CT.build_comparison_rows(loans, scores, as_of)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    return deliveries.publish_comparison(valid, f"{root}/table", database, table)


def comparison_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published comparison table."""
    return build_and_publish(tables.loans(spark, data_dir), tables.scores(spark, data_dir), fresh_path(spark, "comparison"))


def clustered_comparison_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison rows written by quarter, sorted by FICO and VS4 in each file, and read back."""
    valid, _ = CT.build_comparison_rows(tables.loans(spark, data_dir), tables.scores(spark, data_dir))
    path = fresh_path(spark, "comparison-clustered")
    PQ.write_clustered(valid, path)
    return PQ.required_partition(PQ.read_dataset(spark, path, COMPARISON_TABLE)).select(*COMPARISON_COLUMNS)


def cohort_from_merged(
    merged: DataFrame,
    key: str = "loan_identifier",
    fico: str = "borrower_credit_score_at_origination",
    vs4: str = "vs4_trimerge",
    status: str = "current_loan_delinquency_status",
) -> DataFrame:
    """The analysis cohort read from a written merged dataset (loan columns named by the glossary)."""
    return merged.where(in_range(fico, 300, 850) & in_range(vs4, 300, 850) & status_is_whole(status)).select(
        F.col(key).alias("loan_identifier"),
        F.col(fico).alias("fico_score"),
        F.col(vs4).alias("vs4_trimerge"),
        F.col(status).alias("delinquency_status"),
        status_is_delinquent(status).alias("is_delinquent"),
    )


def run_end_to_end(
    loans: DataFrame,
    scores: DataFrame,
    glossary: DataFrame,
    output: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "merged_loan_scores",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Merge, optionally load a database, then report the score comparison, as one application.

    Stages hand data on through ``output``: ``merged`` (the dataset), ``load`` (the database count
    check), ``analysis`` (models and chart tables) and ``report``. A stage whose output is complete is
    not run again, so starting the job again after a stop finishes the interrupted work and ends with
    the same outputs as one uninterrupted run; an incomplete stage is rewritten from scratch.
    """
    spark = loans.sparkSession
    merged_path = f"{output}/merged"
    # The merge counts are part of the merge: without them it runs again.
    if not (PQ.is_complete(spark, merged_path) and PQ.is_complete(spark, f"{output}/merge_report")):
        report = run_loan_score_merge(loans, scores, glossary, merged_path)
        spark.createDataFrame([(json.dumps(asdict(report), default=str),)], "report string").write.mode(
            "overwrite"
        ).text(f"{output}/merge_report")
    merged = spark.read.parquet(merged_path)
    if jdbc_url and not PQ.is_complete(spark, f"{output}/load"):
        jdbc.replace_table(merged, jdbc_url, jdbc_table, jdbc_properties)
        jdbc.load_verification(merged, jdbc_url, jdbc_table, jdbc_properties).write.mode("overwrite").parquet(
            f"{output}/load"
        )
    report_path = f"{output}/report"
    if not PQ.is_complete(spark, report_path):
        report = analysis.run_credit_score_analysis(cohort_from_merged(merged), f"{output}/analysis")
        report.coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, scores = tables.loans(spark, data_dir), tables.scores(spark, data_dir)
    return run_end_to_end(loans, scores, tables.glossary(spark, data_dir), fresh_path(spark, "end-to-end"))


def _staged(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The complete dataset at ``path``, written from ``rows`` where an earlier run did not finish it."""
    if not PQ.is_complete(spark, path):
        PQ.write_dataset(rows(), path)
    return spark.read.parquet(path)


def run_from_raw_files(
    spark: SparkSession, loan_archives: str | list[str], score_files: str | list[str], glossary: DataFrame, output: str
) -> DataFrame:
    """From zipped loan deliveries and delimited score files to the score comparison, in one run.

    ``output`` receives the parsed ``lines``, the ``quarantine`` of bad ones, typed ``loans`` and
    ``scores``, and all that ``run_end_to_end`` writes. Complete stages are not run again after a stop.
    """

    def parsed() -> DataFrame:
        return D.parse_lines(archives.read_zip_lines(spark, loan_archives), deliveries.field_names(glossary))

    lines = _staged(spark, f"{output}/lines", parsed)
    _staged(spark, f"{output}/quarantine", lambda: D.rejected_lines(lines, deliveries.LINE_KEYS))
    loans = _staged(spark, f"{output}/loans", lambda: D.typed_rows(lines, deliveries.LINE_KEYS))
    scores = _staged(spark, f"{output}/scores", lambda: deliveries.scan_score_files(spark, score_files))
    report = run_end_to_end(loans, scores, glossary, output)
    counts = json.loads(spark.read.text(f"{output}/merge_report").first()[0])
    rows = [F.lit(counts[c]).cast("bigint").alias(c) for c in ("loan_rows", "score_rows", "merged_rows")]
    return report.select(*rows, "samples", "correlation", "fico_auc", "vs4_auc")
