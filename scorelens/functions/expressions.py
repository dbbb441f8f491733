"""Column expressions shared across operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid score range of the comparison table, inclusive, for FICO and VS4.
SCORE_MIN, SCORE_MAX = 300, 850
# Valid range of loan-to-value and debt-to-income ratios, inclusive, in percent.
RATIO_MIN, RATIO_MAX = 0, 100
# Risk flag thresholds: strictly above these values is high.
HIGH_LTV, HIGH_DTI = 80, 43
# Divergence category bounds on the absolute score difference: above 50 is high, above 25 medium.
HIGH_DIVERGENCE, MEDIUM_DIVERGENCE = 50, 25
DIVERGENCE_HIGH = "High Divergence"
DIVERGENCE_MEDIUM = "Medium Divergence"
DIVERGENCE_LOW = "Low Divergence"


def identifier_name(display_name: str) -> str:
    """Turn a display name into identifier form.

    Lower case, each run of characters other than a-z and 0-9 made one underscore, none leading or
    trailing: ``Co-Borrower Credit Score at Origination`` gives
    ``co_borrower_credit_score_at_origination``.
    """
    return re.sub(r"[^a-z0-9]+", "_", display_name.lower()).strip("_")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(c: str | Column, lo, hi) -> Column:
    """Inclusive range test; NULL when the value is NULL."""
    c = col_of(c)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def breaks_range(c: str | Column, lo, hi) -> Column:
    """True when a non-null value lies outside [lo, hi]; NULL values pass."""
    c = col_of(c)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def breaks_width(c: str | Column, width: int) -> Column:
    """True when a non-null text is longer than ``width`` characters; blanks count."""
    c = col_of(c)
    return c.isNotNull() & (F.char_length(c) > F.lit(width))


def status_is_whole(status: str | Column) -> Column:
    """A delinquency status counts when, trimmed of blanks, it is a whole number."""
    return F.coalesce(F.trim(col_of(status)).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def status_is_delinquent(status: str | Column) -> Column:
    """1 when the whole-number status is above zero, else 0 (months past due)."""
    t = F.trim(col_of(status))
    above = ~t.startswith("-") & t.rlike("[1-9]")
    return F.when(above, F.lit(1)).otherwise(F.lit(0))


def score_difference(challenger: str | Column, base: str | Column) -> Column:
    return (col_of(challenger) - col_of(base)).cast("int")


def score_ratio(challenger: str | Column, base: str | Column) -> Column:
    """challenger / base as decimal(5,3), rounded half up; NULL on a zero base or overflow."""
    num = col_of(challenger).cast("decimal(10,0)")
    den = col_of(base).cast("decimal(10,0)")
    return F.round(F.try_divide(num, den), 3).try_cast("decimal(5,3)")


def divergence_category(difference: str | Column) -> Column:
    d = F.abs(col_of(difference))
    return (
        F.when(d > HIGH_DIVERGENCE, F.lit(DIVERGENCE_HIGH))
        .when(d > MEDIUM_DIVERGENCE, F.lit(DIVERGENCE_MEDIUM))
        .when(d.isNotNull(), F.lit(DIVERGENCE_LOW))
    )


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL, never an error, when undefined.

    Spark's ``corr`` divides by zero for a constant column under ANSI mode. The co-moments below
    come from the same single-pass aggregates and give NULL in that case.
    """
    x, y = col_of(x), col_of(y)
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.try_divide(F.regr_sxy(y, x), den)


# Exact weighted moments. Scores are small integers, so the sums of w, w*x, w*x*x and w*x*y are exact
# in 64-bit integers, and the central moments n*Sxx - Sx^2 are exact in decimal(38,0). The results do
# not depend on partitioning or on the order rows are added in.


def moment_aggs(prefix: str, x: str | Column, w: str | Column) -> list[Column]:
    x, w = col_of(x).cast("bigint"), col_of(w).cast("bigint")
    present = x.isNotNull()
    return [
        F.sum(F.when(present, w)).alias(f"{prefix}_n"),
        F.sum(w * x).alias(f"{prefix}_s1"),
        F.sum(w * x * x).alias(f"{prefix}_s2"),
    ]


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _central(prefix: str) -> Column:
    n, s1, s2 = F.col(f"{prefix}_n"), F.col(f"{prefix}_s1"), F.col(f"{prefix}_s2")
    return _dec(n) * _dec(s2) - _dec(s1) * _dec(s1)


def moment_mean(prefix: str) -> Column:
    return F.try_divide(F.col(f"{prefix}_s1").cast("double"), F.col(f"{prefix}_n").cast("double"))


def moment_stddev(prefix: str) -> Column:
    """Sample standard deviation (divisor n - 1); NULL for fewer than two rows."""
    n = F.col(f"{prefix}_n")
    var = F.try_divide(_central(prefix).cast("double"), (n.cast("double") * (n - 1).cast("double")))
    return F.when(n >= 2, F.sqrt(var))


def comoment_aggs(prefix: str, x: str | Column, y: str | Column, w: str | Column) -> list[Column]:
    """Aggregates for a correlation over rows where both x and y are present."""
    x, y, w = col_of(x).cast("bigint"), col_of(y).cast("bigint"), col_of(w).cast("bigint")
    both = x.isNotNull() & y.isNotNull()
    wx = F.when(both, w)
    return [
        F.sum(wx).alias(f"{prefix}_n"),
        F.sum(wx * x).alias(f"{prefix}_sx"),
        F.sum(wx * y).alias(f"{prefix}_sy"),
        F.sum(wx * x * x).alias(f"{prefix}_sxx"),
        F.sum(wx * y * y).alias(f"{prefix}_syy"),
        F.sum(wx * x * y).alias(f"{prefix}_sxy"),
    ]


def comoment_corr(prefix: str) -> Column:
    """Pearson correlation from ``comoment_aggs``; NULL with fewer than two rows or a constant side."""

    def g(name: str) -> Column:
        return _dec(F.col(f"{prefix}_{name}"))

    n = g("n")
    cxy = n * g("sxy") - g("sx") * g("sy")
    cxx = n * g("sxx") - g("sx") * g("sx")
    cyy = n * g("syy") - g("sy") * g("sy")
    den = F.sqrt(cxx.cast("double")) * F.sqrt(cyy.cast("double"))
    return F.when((cxx > 0) & (cyy > 0), cxy.cast("double") / den)
