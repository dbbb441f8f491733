"""Joining loans to their scores, naming loan columns, and measuring how the join matched.

Aggregates over the merged rows (row counts, match rate, duplicate keys) never build the merged rows:
each side is first reduced to a row count per key, so a key repeated on both sides costs one row per
side instead of the product of its repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.expressions import identifier_name

KEY = "loan_identifier"
SCORE_KEY = "score_loan_identifier"


def glossary_names(glossary: DataFrame) -> list[str]:
    """Field names of the glossary in position order, in identifier form.

    The glossary holds one row per loan field, so collecting it is bounded by the field count.
    """
    rows = glossary.select("position", "field_name").orderBy("position").collect()
    return [identifier_name(r["field_name"]) for r in rows]


def glossary_rename(df: DataFrame, names: list[str]) -> DataFrame:
    """Give column i the i-th name, all at once; extra columns keep their names.

    Renaming in one projection means a new name equal to another column's old name is not renamed a
    second time. Duplicate resulting names are an error.
    """
    current = df.columns
    renamed = list(names[: len(current)]) + current[len(names):]
    dupes = sorted({n for n in renamed if renamed.count(n) > 1})
    if dupes:
        raise ValueError(f"renaming gives duplicate column names: {dupes}")
    return df.toDF(*renamed)


def loan_score_join(
    loans: DataFrame,
    scores: DataFrame,
    loan_key: str = KEY,
    score_key: str = KEY,
    score_key_name: str = SCORE_KEY,
) -> DataFrame:
    """Inner equi-join of loans and scores; both keys kept, repeats multiply, null keys drop.

    Both sides grow with the loan count, so no side is broadcast by hint: adaptive execution picks
    the strategy and splits skewed keys at run time.
    """
    s = scores.withColumnRenamed(score_key, score_key_name)
    return loans.join(s, loans[loan_key] == s[score_key_name], "inner")


def key_counts(df: DataFrame, name: str, key: str = KEY, **conditions) -> DataFrame:
    """Rows per key, plus rows per key meeting each named condition."""
    aggs = [F.count(F.lit(1)).alias(name)]
    aggs += [F.count_if(cond).alias(alias) for alias, cond in conditions.items()]
    return df.groupBy(key).agg(*aggs)


def merged_key_counts(loans: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """Per key present on both sides: loan rows, score rows and merged rows (their product)."""
    lk = key_counts(loans, "loan_rows", key)
    sk = key_counts(scores, "score_rows", key)
    return lk.join(sk, key).withColumn("merged_rows", F.col("loan_rows") * F.col("score_rows"))


def join_match_rate(loans: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """One row: merged_rows, matches, match_rate (percent) and coverage of loan rows.

    After an inner join every merged row has a score key, so the match rate is 100, or 0 when nothing
    merged. Coverage is the informative figure: the share of loan rows that found a score.
    """
    lk = key_counts(loans, "loan_rows", key)
    sk = key_counts(scores, "score_rows", key).where(F.col(key).isNotNull())
    per_key = lk.join(sk, key, "left")
    out = per_key.agg(
        F.coalesce(F.sum(F.col("loan_rows") * F.col("score_rows")), F.lit(0)).alias("merged_rows"),
        F.coalesce(
            F.sum(F.when(F.col(key).isNotNull(), F.col("loan_rows") * F.col("score_rows"))), F.lit(0)
        ).alias("matches"),
        F.coalesce(F.sum(F.when(F.col("score_rows").isNotNull(), F.col("loan_rows"))), F.lit(0)).alias(
            "covered"
        ),
        F.coalesce(F.sum("loan_rows"), F.lit(0)).alias("loan_total"),
    )
    return out.select(
        F.col("merged_rows").cast("bigint"),
        F.col("matches").cast("bigint"),
        F.coalesce(F.try_divide(F.col("matches") * 100.0, F.col("merged_rows")), F.lit(0.0)).alias("match_rate"),
        F.coalesce(F.try_divide(F.col("covered").cast("double"), F.col("loan_total")), F.lit(0.0)).alias(
            "coverage"
        ),
    )


def unmatched_loans(loans: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """Loans without any score row, with their loan row count; the merge drops them."""
    counted = key_counts(loans, "loan_rows", key).where(F.col(key).isNotNull())
    return counted.join(scores.select(key).distinct(), key, "left_anti")


def orphan_scores(loans: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """Score keys that match no loan, with their score row count."""
    counted = key_counts(scores, "score_rows", key).where(F.col(key).isNotNull())
    return counted.join(loans.select(key).distinct(), key, "left_anti")


def primary_key_check(loans: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """Keys on more than one merged row, with the number of merged rows holding each.

    Null keys never pair in an equi-join, so no null key can appear here.
    """
    return (
        merged_key_counts(loans, scores, key)
        .where(F.col("merged_rows") > 1)
        .select(F.col(key), F.col("merged_rows").alias("row_count"))
    )


def merged_preview(merged: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``columns`` in ascending order of those columns, nulls last.

    Planned as a top-k: each task keeps its best ``n`` rows and only those reach the final sort.
    """
    return merged.select(*columns).orderBy(*[F.col(c).asc_nulls_last() for c in columns]).limit(n)
