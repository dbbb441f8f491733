"""Profiles of the raw inputs: repeated rows and keys, nulls and distinct values, stage sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.expressions import in_range, status_is_whole
from scorelens.operators.merge import KEY

COUNT = "_rows"


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns with their multiplicity; grouping treats NULLs as equal.

    The first aggregation runs map-side, so a row repeated many times shrinks before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COUNT))


def score_key_check(scores: DataFrame, key: str = KEY) -> DataFrame:
    """Keys listed more than once, with their row count and number of distinct versions.

    ``versions`` = 1 means exact repeats only; more means revised scores.
    """
    return (
        _row_groups(scores)
        .groupBy(key)
        .agg(F.sum(COUNT).cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") > 1)
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal), repeated rows and distinct non-null first-column keys."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        g = _row_groups(df).agg(
            F.sum(COUNT).alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )
        parts.append(
            g.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint"),
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.col("distinct_keys").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows where it is NULL and distinct non-null values.

    Every column is counted by itself: its values are grouped, in their own type, and reduced map-side. A
    task then reads one column and holds the values of that column only, however many the table has. Text
    is compared exactly.
    """
    parts = []
    for name, df in tables.items():
        for column in df.columns:
            per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                per_value.agg(
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
                    F.count("value").cast("bigint").alias("distinct_count"),
                ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "null_count", "distinct_count")
            )
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_loans_by_seller(
    loans: DataFrame, seller: str = "seller_name", key: str = KEY, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct loans and exact rows per seller, sellers matched trimmed and case-blind.

    HyperLogLog++ sketches merge map-side, so a seller holding a large share of rows never sends its
    keys through one task.
    """
    name = F.upper(F.trim(F.col(seller)))
    return loans.groupBy(name.alias("seller_name")).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("distinct_loans"),
        F.count(F.lit(1)).alias("rows"),
    )


def table_profile(loans: DataFrame, scores: DataFrame, merged_columns: int, cohort_columns: int = 5) -> DataFrame:
    """Rows and columns of each stage: loans, scores, merged rows and the cohort.

    Merged and cohort sizes come from per-key counts of each side, so neither is materialized.
    """
    lk = loans.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("l"),
        F.count_if(in_range("borrower_credit_score", 300, 850) & status_is_whole("delinquency_status")).alias("lc"),
    )
    sk = scores.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("s"),
        F.count_if(in_range("vs4_trimerge", 300, 850)).alias("sc"),
    )
    per_key = lk.join(sk, KEY, "full")
    totals = per_key.agg(
        F.coalesce(F.sum("l"), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("scores"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNotNull(), F.col("l") * F.col("s"))), F.lit(0)).alias("merged"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNotNull(), F.col("lc") * F.col("sc"))), F.lit(0)).alias("cohort"),
    )
    rows = [
        ("loans", "loans", len(loans.columns)),
        ("scores", "scores", len(scores.columns)),
        ("merged", "merged", merged_columns),
        ("cohort", "cohort", cohort_columns),
    ]
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(stage).alias("stage_name"),
                        F.col(c).cast("bigint").alias("row_count"),
                        F.lit(n).cast("int").alias("column_count"),
                    )
                    for stage, c, n in rows
                ]
            )
        )
    )
