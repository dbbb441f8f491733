"""Shaping merged rows into the typed comparison table, and its rules, features and views.

The comparison table holds one row per loan: identifiers, five VS4 variants, FICO, loan attributes,
the VS4-minus-FICO features, two risk flags and audit times. Parquet enforces none of the table's
constraints, so each rule is an expression, and rows that break any rule are quarantined with the
names of the rules they break rather than failing the load.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.expressions import (
    HIGH_DTI,
    HIGH_LTV,
    RATIO_MAX,
    RATIO_MIN,
    SCORE_MAX,
    SCORE_MIN,
    breaks_range,
    breaks_width,
    divergence_category,
    score_difference,
    score_ratio,
)
from scorelens.operators.merge import KEY, loan_score_join
from scorelens.schemas import CANDIDATE_COLUMNS, COMPARISON_COLUMNS, VS4_VARIANTS

# Range rules of the comparison table, in order: (rule name, merged column, low, high), inclusive.
RANGE_RULES = [
    ("chk_fico_range", "borrower_credit_score", SCORE_MIN, SCORE_MAX),
    ("chk_vs4_range", "vs4_trimerge", SCORE_MIN, SCORE_MAX),
    ("chk_ltv_range", "original_ltv", RATIO_MIN, RATIO_MAX),
    ("chk_dti_range", "original_dti", RATIO_MIN, RATIO_MAX),
]
# Column contract of the comparison table, in order: (rule name, merged column, max characters);
# a width of None means the column is required.
CONTRACT_RULES = [
    ("quarter_required", "acquisition_quarter", None),
    ("quarter_width", "acquisition_quarter", 10),
    ("purpose_width", "loan_purpose", 20),
    ("property_type_width", "property_type", 20),
    ("occupancy_width", "occupancy_status", 20),
    ("homebuyer_width", "first_time_homebuyer_flag", 1),
]
PRIMARY_KEY_RULE = "primary_key"
# Columns that come from the score file; every other rule column comes from the loan row.
SCORE_SIDE_COLUMNS = {"acquisition_quarter", *VS4_VARIANTS}


def range_rule_exprs() -> list[tuple[str, str, Column]]:
    return [(name, c, breaks_range(c, lo, hi)) for name, c, lo, hi in RANGE_RULES]


def contract_rule_exprs() -> list[tuple[str, str, Column]]:
    out = []
    for name, c, width in CONTRACT_RULES:
        cond = F.col(c).isNull() if width is None else breaks_width(c, width)
        out.append((name, c, cond))
    return out


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in rule order; empty when the row passes all of them."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def conform_comparison(merged: DataFrame) -> DataFrame:
    """Shape merged rows to the candidate columns of the comparison table; nothing is filtered.

    The loan key becomes decimal text; scores, attributes and text are carried as delivered.
    """
    return merged.select(*conformed_columns())


def score_features(df: DataFrame, base: str = "fico_score", challenger: str = "vs4_trimerge") -> DataFrame:
    """Add challenger-minus-base difference, ratio (decimal, 3 places, half up) and absolute difference."""
    diff = score_difference(challenger, base)
    return df.withColumns(
        {
            "score_difference": diff,
            "score_ratio": score_ratio(challenger, base),
            "score_abs_diff": F.abs(diff),
        }
    )


def risk_flags(
    df: DataFrame,
    ltv: str = "original_ltv",
    dti: str = "original_dti",
    ltv_limit: float = HIGH_LTV,
    dti_limit: float = HIGH_DTI,
) -> DataFrame:
    """Flag LTV above 80 and DTI above 43, strictly; a NULL value gives a NULL flag."""
    return df.withColumns(
        {"high_ltv_flag": F.col(ltv) > F.lit(ltv_limit), "high_dti_flag": F.col(dti) > F.lit(dti_limit)}
    )


def audit_timestamps(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Set created_at and updated_at to the load time, or to ``as_of`` for repeatable output.

    A time without a zone is in UTC, whatever the zone of the machine that plans the job.
    """
    if as_of is not None and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    ts = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.withColumns({"created_at": ts, "updated_at": ts})


def conformed_columns() -> list[Column]:
    """The candidate columns as expressions over merged rows."""
    return [
        F.col(KEY).cast("string").alias("loan_identifier"),
        F.col("acquisition_quarter"),
        *[F.col(v) for v in VS4_VARIANTS],
        F.col("borrower_credit_score").alias("fico_score"),
        *[
            F.col(c)
            for c in (
                "original_ltv",
                "original_dti",
                "original_upb",
                "original_interest_rate",
                "loan_purpose",
                "property_type",
                "number_of_units",
                "occupancy_status",
                "first_time_homebuyer_flag",
            )
        ],
    ]


def enrich(candidates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Candidate columns to the full comparison row: features, flags and audit times."""
    return audit_timestamps(risk_flags(score_features(candidates)), as_of).select(*COMPARISON_COLUMNS)


LOAN_SIDE = [
    "borrower_credit_score",
    "original_ltv",
    "original_dti",
    "original_upb",
    "original_interest_rate",
    "loan_purpose",
    "property_type",
    "number_of_units",
    "occupancy_status",
    "first_time_homebuyer_flag",
]
SCORE_SIDE = ["acquisition_quarter", *VS4_VARIANTS]


def _one_per_key(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Per key: its row count and, for a key on one row, that row (as a struct)."""
    return df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias(f"{name}_rows"), F.first(F.struct(*[F.col(c) for c in cols])).alias(name)
    )


def build_comparison_rows(
    loans: DataFrame, scores: DataFrame, as_of: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Valid comparison rows and the quarantined candidates with the rules they break.

    A key on more than one merged row breaks the primary key; every candidate of such a key is
    quarantined, since none of them can be chosen as the loan's row. A valid row therefore needs its
    key on exactly one loan row and one score row, so valid rows come from one aggregation per side
    (row count and row per key) joined on the key: each input is scanned and shuffled once. Only the
    keys that repeat go back to the inputs, to list their candidates in the quarantine.
    """
    lk = _one_per_key(loans, LOAN_SIDE, "l")
    sk = _one_per_key(scores, SCORE_SIDE, "s")
    per_key = lk.join(sk, KEY)
    single = per_key.where((F.col("l_rows") == 1) & (F.col("s_rows") == 1)).select(
        KEY, "l.*", "s.*", F.lit(1).cast("bigint").alias("merged_rows")
    )
    rules = [(n, c) for n, _, c in range_rule_exprs() + contract_rule_exprs()]
    rules.append((PRIMARY_KEY_RULE, F.col("merged_rows") > 1))
    checked = single.select(*conformed_columns(), violations(rules).alias("violations"))
    valid = enrich(checked.where(F.size("violations") == 0).select(*CANDIDATE_COLUMNS), as_of)

    repeated = per_key.where(F.col("l_rows") * F.col("s_rows") > 1).select(
        KEY, (F.col("l_rows") * F.col("s_rows")).alias("merged_rows")
    )
    repeated_rows = loan_score_join(loans.join(repeated, KEY, "left_semi"), scores).join(repeated, KEY)
    repeated_checked = repeated_rows.select(*conformed_columns(), violations(rules).alias("violations"))
    rejected = checked.where(F.size("violations") > 0).unionByName(repeated_checked)
    return valid, rejected


def _keeps_rules(of_scores: bool) -> Column:
    """Whether a row breaks none of the rules on the score file's columns, or on the loan's."""
    rules = range_rule_exprs() + contract_rule_exprs()
    broken = [F.coalesce(c, F.lit(False)) for _, col, c in rules if (col in SCORE_SIDE_COLUMNS) == of_scores]
    return ~reduce(or_, broken)


def comparable_loans(loans: DataFrame) -> DataFrame:
    """Key and ``fico_score`` of the loans that a single valid score row puts into the comparison table."""
    single = _one_per_key(loans, LOAN_SIDE, "l").where("l_rows = 1").select(KEY, "l.*")
    return single.where(_keeps_rules(of_scores=False)).select(KEY, F.col("borrower_credit_score").alias("fico_score"))


def comparable_scores(scores: DataFrame) -> DataFrame:
    """The score rows that break no rule by themselves."""
    return scores.where(_keeps_rules(of_scores=True))


def score_divergence(table: DataFrame) -> DataFrame:
    """Comparison rows with a non-null difference, labeled Low, Medium or High Divergence."""
    return table.where(F.col("score_difference").isNotNull()).select(
        "loan_identifier",
        "fico_score",
        "vs4_trimerge",
        "score_difference",
        divergence_category("score_difference").alias("divergence_category"),
        "original_ltv",
        "original_dti",
        "loan_purpose",
    )


def rule_checks(
    merged: DataFrame,
    rules: list[tuple[str, str, Column]],
    value_columns: list[Column],
) -> DataFrame:
    """Merged rows that break at least one rule, with chosen values and the broken rules' names."""
    checked = merged.select(*value_columns, violations([(n, c) for n, _, c in rules]).alias("violations"))
    return checked.where(F.size("violations") > 0)


def range_checks(merged: DataFrame) -> DataFrame:
    """Merged rows whose FICO, trimerge VS4, LTV or DTI leave the table's ranges; NULL passes."""
    values = [
        F.col(KEY),
        F.col("borrower_credit_score").alias("fico_score"),
        F.col("vs4_trimerge"),
        F.col("original_ltv"),
        F.col("original_dti"),
    ]
    return rule_checks(merged, range_rule_exprs(), values)


def column_contract_check(merged: DataFrame) -> DataFrame:
    """Merged rows without a quarter or with text wider than the table's columns."""
    values = [
        F.col(KEY),
        F.col("acquisition_quarter"),
        F.col("loan_purpose"),
        F.col("property_type"),
        F.col("occupancy_status"),
        F.col("first_time_homebuyer_flag"),
    ]
    return rule_checks(merged, contract_rule_exprs(), values)


def rule_violation_counts(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Merged rows breaking each rule, all eleven rules listed, without building the merged rows.

    Every rule but the primary key reads one side only, so each side is reduced to per-key counts of
    its rows and of its rows breaking each rule; a loan-side rule then breaks on
    ``broken loan rows x score rows`` merged rows of the key, and a score-side rule symmetrically.
    """
    all_rules = range_rule_exprs() + contract_rule_exprs()
    loan_rules = [(n, c) for n, col, c in all_rules if col not in SCORE_SIDE_COLUMNS]
    score_rules = [(n, c) for n, col, c in all_rules if col in SCORE_SIDE_COLUMNS]
    lk = loans.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("loan_rows"), *[F.count_if(c).alias(n) for n, c in loan_rules]
    )
    sk = scores.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("score_rows"), *[F.count_if(c).alias(n) for n, c in score_rules]
    )
    per_key = lk.join(sk, KEY)
    sums = [F.sum(F.col(n) * F.col("score_rows")).alias(n) for n, _ in loan_rules]
    sums += [F.sum(F.col("loan_rows") * F.col(n)).alias(n) for n, _ in score_rules]
    merged = F.col("loan_rows") * F.col("score_rows")
    sums.append(F.sum(F.when(merged > 1, merged)).alias(PRIMARY_KEY_RULE))
    totals = per_key.agg(*sums)
    order = [n for n, _, _ in all_rules] + [PRIMARY_KEY_RULE]
    stacked = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in order)
    return totals.selectExpr(f"stack({len(order)}, {stacked}) as (rule, violating_rows)")
