"""Publishing the comparison table and its two views in the session catalog.

The catalog's table is a pointer to one version of the data. Publishing another version moves the pointer in
a single catalog update, and the views read the table by name, so all three change together and none is
ever missing. Queries that began before go on reading their version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.functions.expressions import HIGH_DIVERGENCE, MEDIUM_DIVERGENCE
from scorelens.schemas import COMPARISON_COMMENTS, COMPARISON_TABLE

TABLE_COMMENT = "One row per loan: FICO and VantageScore 4.0 side by side, with loan attributes and risk flags"
SUMMARY_COMMENT = "Per acquisition quarter: loan count, mean scores, spread and quartiles of the difference, correlation"
DIVERGENCE_COMMENT = "Each loan labeled Low, Medium or High Divergence by the absolute VS4 - FICO difference"


def summary_view_sql(table: str) -> str:
    """The quarterly summary view over the comparison table."""
    return f"""
SELECT acquisition_quarter,
       count(*) AS loan_count,
       avg(fico_score) AS avg_fico,
       avg(vs4_trimerge) AS avg_vs4,
       avg(score_difference) AS avg_score_diff,
       stddev_samp(score_difference) AS stddev_score_diff,
       percentile_cont(0.25) WITHIN GROUP (ORDER BY score_difference) AS p25_score_diff,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY score_difference) AS median_score_diff,
       percentile_cont(0.75) WITHIN GROUP (ORDER BY score_difference) AS p75_score_diff,
       try_divide(regr_sxy(vs4_trimerge, fico_score),
                  sqrt(regr_sxx(vs4_trimerge, fico_score) * regr_syy(vs4_trimerge, fico_score))) AS fico_vs4_correlation
FROM {table}
GROUP BY acquisition_quarter
ORDER BY acquisition_quarter NULLS LAST"""


def divergence_view_sql(table: str) -> str:
    """The score divergence view: Low rows are kept, as the view's SQL does."""
    return f"""
SELECT loan_identifier, fico_score, vs4_trimerge, score_difference,
       CASE WHEN abs(score_difference) > {HIGH_DIVERGENCE} THEN 'High Divergence'
            WHEN abs(score_difference) > {MEDIUM_DIVERGENCE} THEN 'Medium Divergence'
            ELSE 'Low Divergence' END AS divergence_category,
       original_ltv, original_dti, loan_purpose
FROM {table}
WHERE score_difference IS NOT NULL"""


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(spark: SparkSession, qualified: str) -> list[tuple] | None:
    """Name, type, comment and partitioning of the table's columns, or None without such a table."""
    if not spark.catalog.tableExists(qualified):
        return None
    return [(c.name, c.dataType, c.description, c.isPartition) for c in spark.catalog.listColumns(qualified)]


def publish_comparison_table(
    spark: SparkSession, location: str, database: str = "scorelens", table: str = "credit_score_comparison"
) -> DataFrame:
    """Point the catalog's comparison table at the Parquet files in ``location``.

    The table, with its comments, and the views ``credit_score_summary`` and ``score_divergence`` are
    created once. A table of that name with other columns is replaced.
    """
    qualified = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    fields = [(f.name, f.dataType.simpleString(), COMPARISON_COMMENTS[f.name]) for f in COMPARISON_TABLE]
    known = _columns(spark, qualified)
    if known == [(*field, False) for field in fields]:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_quote(location)}")
    else:
        if known is not None:
            spark.sql(f"DROP TABLE {qualified}")  # external: its files stay
        columns = ", ".join(f"{name} {kind} COMMENT {_quote(comment)}" for name, kind, comment in fields)
        comment = f"COMMENT {_quote(TABLE_COMMENT)}"
        spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet {comment} LOCATION {_quote(location)}")
    spark.catalog.refreshTable(qualified)
    for view, comment, statement in (
        ("credit_score_summary", SUMMARY_COMMENT, summary_view_sql(qualified)),
        ("score_divergence", DIVERGENCE_COMMENT, divergence_view_sql(qualified)),
    ):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{view} COMMENT {_quote(comment)} AS{statement}")
    return spark.table(qualified)


def column_comments(spark: SparkSession, qualified: str) -> dict[str, str]:
    return {c.name: c.description for c in spark.catalog.listColumns(qualified)}

