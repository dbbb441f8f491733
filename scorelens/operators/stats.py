"""Summary statistics of the scores: moments, correlations, quantiles, histograms and rates.

Cohort statistics take the weighted cohort of ``cohort.cohort_weights`` and use exact integer sums
(``functions.expressions``), so they equal the row-level statistics of the expanded cohort exactly,
whatever the partitioning. Comparison-table statistics (one row per loan) use Spark's aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.expressions import (
    comoment_aggs,
    comoment_corr,
    divergence_category,
    moment_aggs,
    moment_mean,
    moment_stddev,
    safe_corr,
)

W = "weight"
QUARTILES = [0.25, 0.5, 0.75]


def score_moments(cw: DataFrame, scores: tuple[str, ...] = ("fico_score", "vs4_trimerge")) -> DataFrame:
    """Mean and sample standard deviation of each score over the cohort, one row per score."""
    aggs = [a for i, s in enumerate(scores) for a in moment_aggs(f"m{i}", s, W)]
    totals = cw.agg(*aggs)
    rows = [
        F.struct(F.lit(s).alias("score"), moment_mean(f"m{i}").alias("mean"), moment_stddev(f"m{i}").alias("stddev"))
        for i, s in enumerate(scores)
    ]
    return totals.select(F.inline(F.array(*rows)))


def score_correlation(cw: DataFrame, x: str = "fico_score", y: str = "vs4_trimerge") -> DataFrame:
    """Pearson correlation of two scores over the cohort; NULL when undefined."""
    return cw.agg(*comoment_aggs("c", x, y, W)).select(comoment_corr("c").alias("correlation"))


def seller_score_summary(cw: DataFrame, seller: str = "seller_name") -> DataFrame:
    """Per seller: cohort rows, mean FICO and VS4, mean and deviation of VS4 - FICO, delinquency rate.

    Input is the weighted cohort grouped by seller; the seller holding a large share of loans is
    reduced map-side before the shuffle like any other.
    """
    diff = F.col("vs4_trimerge") - F.col("fico_score")
    g = cw.groupBy(seller).agg(
        *moment_aggs("f", "fico_score", W),
        *moment_aggs("v", "vs4_trimerge", W),
        *moment_aggs("d", diff, W),
        F.sum(F.col(W) * F.col("is_delinquent")).alias("delinquent"),
    )
    return g.select(
        F.col(seller).alias("seller_name"),
        F.col("f_n").cast("bigint").alias("loan_count"),
        moment_mean("f").alias("avg_fico"),
        moment_mean("v").alias("avg_vs4"),
        moment_mean("d").alias("avg_score_diff"),
        moment_stddev("d").alias("stddev_score_diff"),
        (F.col("delinquent") / F.col("f_n")).alias("delinquency_rate"),
    )


def score_pair_density(cw: DataFrame, x: str = "fico_score", y: str = "vs4_trimerge") -> DataFrame:
    """Cohort rows at each pair of score values, the data behind a scatter chart."""
    return cw.groupBy(x, y).agg(F.sum(W).cast("bigint").alias("loan_count"))


def class_histogram(
    cw: DataFrame, value: str = "fico_score", label: str = "is_delinquent", bins: int = 40
) -> DataFrame:
    """Equal-width bins of ``value`` per class, each class over its own range, empty bins included.

    Bin b of a class spans [lo + b(hi-lo)/bins, lo + (b+1)(hi-lo)/bins); the top bin is closed. A
    constant class is widened by one half on each side. Integer scores are binned with integer
    arithmetic, so no value lands on the wrong side of an edge through rounding.
    """
    ranges = cw.where(F.col(W) > 0).groupBy(label).agg(F.min(value).alias("vmin"), F.max(value).alias("vmax"))
    ranges = ranges.select(
        label,
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin").cast("double")).alias("lo"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax").cast("double")).alias("hi"),
        "vmin",
        "vmax",
    )
    # The per-class range table has one row per class; broadcasting it is bounded by the class count.
    binned = cw.join(F.broadcast(ranges), label).select(
        label,
        F.when(
            F.col("vmin") == F.col("vmax"),
            F.lit(bins // 2),
        )
        .otherwise(
            F.least(
                F.lit(bins - 1),
                F.floor(
                    (F.col(value) - F.col("vmin")).cast("bigint") * bins / (F.col("vmax") - F.col("vmin")).cast("bigint")
                ).cast("int"),
            )
        )
        .alias("bin"),
        W,
    )
    counts = binned.groupBy(label, "bin").agg(F.sum(W).cast("bigint").alias("loan_count"))
    grid = ranges.select(
        label, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).withColumns(
        {
            "lower": F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins,
            "upper": F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / bins,
        }
    )
    return grid.join(counts, [label, "bin"], "left").select(
        F.col(label).cast("int").alias(label),
        F.col("bin").cast("int"),
        "lower",
        "upper",
        F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"),
    )


def delinquency_by_score_band(
    cw: DataFrame, scores: tuple[str, ...] = ("fico_score", "vs4_trimerge"), width: int = 20
) -> DataFrame:
    """Delinquency rate per ``width``-point band of each score (719 falls in band 700)."""
    parts = []
    for s in scores:
        parts.append(
            cw.select(
                F.lit(s).alias("score"),
                (F.floor(F.col(s) / width) * width).cast("int").alias("band_start"),
                "is_delinquent",
                W,
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    g = stacked.groupBy("score", "band_start").agg(
        F.sum(W).cast("bigint").alias("loan_count"),
        F.sum(F.col(W) * F.col("is_delinquent")).cast("bigint").alias("delinquent_count"),
    )
    return g.withColumn("delinquency_rate", F.col("delinquent_count") / F.col("loan_count"))


def divergence_delinquency(cw: DataFrame) -> DataFrame:
    """Delinquency rate by divergence category and by which score is higher."""
    diff = F.col("vs4_trimerge") - F.col("fico_score")
    higher = F.when(diff > 0, "vs4").when(diff < 0, "fico").otherwise("equal")
    g = cw.groupBy(divergence_category(diff).alias("divergence_category"), higher.alias("higher_score")).agg(
        F.sum(W).cast("bigint").alias("loan_count"),
        F.sum(F.col(W) * F.col("is_delinquent")).cast("bigint").alias("delinquent_count"),
    )
    return g.withColumn("delinquency_rate", F.col("delinquent_count") / F.col("loan_count"))


# Statistics of the comparison table, one row per loan.


def quarterly_score_stats(table: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    return table.groupBy(key).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.avg("fico_score").alias("avg_fico"),
        F.avg("vs4_trimerge").alias("avg_vs4"),
        F.avg("score_difference").alias("avg_score_diff"),
        F.stddev_samp("score_difference").alias("stddev_score_diff"),
    )


def quarterly_diff_percentiles(table: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    """Exact, linearly interpolated quartiles of the score difference per quarter.

    Spark's exact percentile keeps a count per distinct value; score differences take few values, so
    the per-group state stays small however many loans a quarter holds.
    """
    q = F.percentile(F.col("score_difference"), F.array(*[F.lit(p) for p in QUARTILES]))
    g = table.groupBy(key).agg(q.alias("q"))
    return g.select(
        key,
        F.col("q")[0].alias("p25_score_diff"),
        F.col("q")[1].alias("median_score_diff"),
        F.col("q")[2].alias("p75_score_diff"),
    )


def approx_quarterly_percentiles(
    table: DataFrame, key: str = "acquisition_quarter", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per quarter; rank error at most 1/accuracy of the quarter's rows."""
    q = F.percentile_approx(F.col("score_difference"), [*QUARTILES], accuracy)
    g = table.groupBy(key).agg(q.alias("q"))
    return g.select(
        key,
        F.col("q")[0].alias("p25_score_diff"),
        F.col("q")[1].alias("median_score_diff"),
        F.col("q")[2].alias("p75_score_diff"),
    )


def quarterly_correlation(table: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    return table.groupBy(key).agg(safe_corr("fico_score", "vs4_trimerge").alias("fico_vs4_correlation"))


def score_pair_counts(table: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    """Loans of each group at each pair of FICO and VS4, nulls included; bounded by the score domain."""
    return table.groupBy(key, "fico_score", "vs4_trimerge").agg(F.count(F.lit(1)).alias(W))


def summary_of_counts(counts: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    """The quarterly summary from ``score_pair_counts``: exact sums, so equal counts give equal figures."""
    diff = F.col("vs4_trimerge") - F.col("fico_score")
    g = counts.groupBy(key).agg(
        F.sum(W).cast("bigint").alias("loan_count"),
        *moment_aggs("f", "fico_score", W),
        *moment_aggs("v", "vs4_trimerge", W),
        *moment_aggs("d", diff, W),
        *comoment_aggs("c", "fico_score", "vs4_trimerge", W),
        F.percentile(diff, F.array(*[F.lit(p) for p in QUARTILES]), F.col(W)).alias("q"),
    )
    return g.select(
        key,
        "loan_count",
        moment_mean("f").alias("avg_fico"),
        moment_mean("v").alias("avg_vs4"),
        moment_mean("d").alias("avg_score_diff"),
        moment_stddev("d").alias("stddev_score_diff"),
        F.col("q")[0].alias("p25_score_diff"),
        F.col("q")[1].alias("median_score_diff"),
        F.col("q")[2].alias("p75_score_diff"),
        comoment_corr("c").alias("fico_vs4_correlation"),
    ).orderBy(F.col(key).asc_nulls_last())


def quarterly_score_summary(table: DataFrame, key: str = "acquisition_quarter") -> DataFrame:
    """The quarterly summary view: counts, means, spread, quartiles and correlation, by quarter."""
    return summary_of_counts(score_pair_counts(table, key), key)


def divergence_by_quarter(table: DataFrame) -> DataFrame:
    d = table.where(F.col("score_difference").isNotNull())
    return d.groupBy("acquisition_quarter", divergence_category("score_difference").alias("divergence_category")).agg(
        F.count(F.lit(1)).alias("loan_count")
    )


def divergence_risk_profile(table: DataFrame) -> DataFrame:
    d = table.where(F.col("score_difference").isNotNull())
    return d.groupBy(divergence_category("score_difference").alias("divergence_category")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("high_ltv_flag")).alias("high_ltv_count"),
        F.count_if(F.col("high_dti_flag")).alias("high_dti_count"),
    )


def score_band_migration(cw: DataFrame, key: str = "acquisition_quarter", width: int = 20) -> DataFrame:
    """Per group: cohort rows, rows whose ``width``-point FICO band and VS4 band differ, that share,
    and the mean absolute number of bands between them; sizes how often the two scores would put a
    borrower in different pricing tiers."""
    fb = F.floor(F.col("fico_score") / width)
    vb = F.floor(F.col("vs4_trimerge") / width)
    g = cw.groupBy(key).agg(
        F.sum(W).cast("bigint").alias("loan_count"),
        F.sum(F.when(fb != vb, F.col(W)).otherwise(0)).cast("bigint").alias("moved_count"),
        F.sum(F.col(W) * F.abs(fb - vb)).alias("band_steps"),
    )
    return g.select(
        key,
        "loan_count",
        "moved_count",
        (F.col("moved_count") / F.col("loan_count")).alias("moved_share"),
        (F.col("band_steps") / F.col("loan_count")).alias("avg_band_shift"),
    )
