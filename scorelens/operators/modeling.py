"""Stratified split, single-score logistic models, probabilities and model persistence.

The split and the fits work on frequency tables rather than rows. Identical cohort rows are counted
once with a multiplicity before anything is shuffled; a model of one score only needs the number of
training rows at each (score value, label), at most a few hundred values per class, so fitting costs
the same at any data size and the optimum is that of the row-level penalized likelihood.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.session import materialize

LABEL = "is_delinquent"
SPLIT_COLUMNS = ["loan_identifier", "fico_score", "vs4_trimerge", "delinquency_status", LABEL]
# Hash buckets used to find each class's cut point: the top 16 bits of a 64-bit hash.
BUCKET_BITS = 16
# Rows generated per task when a heavily repeated row is expanded back into rows.
EXPAND_CHUNK = 100_000


def split_counts(
    cohort: DataFrame,
    seed: int = 42,
    test_fraction: float | str = "0.3",
    columns: list[str] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Distinct cohort rows with ``rows`` (multiplicity) and ``test_rows`` (copies in the test set).

    Each class of n rows puts exactly floor(f n + 0.5) rows in the test set. Rows are ordered by a
    64-bit hash of the seed and their content, so the same input and seed always give the same split,
    however the data is partitioned; identical rows are interchangeable, so only how many copies go
    to the test set matters. The cut is found from row counts per (class, hash bucket), a table of at
    most 2 x 65,536 rows, and only the rows of the one bucket the cut falls in are ranked. A cohort that
    is already counted gives its multiplicities in ``rows``.
    """
    columns = columns or SPLIT_COLUMNS
    frac = Decimal(str(test_fraction))
    copies = F.sum("rows") if "rows" in cohort.columns else F.count(F.lit(1))
    distinct = cohort.groupBy(*columns).agg(copies.alias("rows"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    distinct = distinct.withColumns({"h": h, "bucket": F.shiftright(h, 64 - BUCKET_BITS).cast("int")})
    distinct = materialize(distinct, "split-rows")  # counted and marked below; the cohort is joined once

    per_bucket = distinct.groupBy(label, "bucket").agg(F.sum("rows").alias("bucket_rows"))
    by_bucket = Window.partitionBy(label).orderBy("bucket")
    per_bucket = per_bucket.withColumns(
        {
            "before": F.coalesce(
                F.sum("bucket_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "class_rows": F.sum("bucket_rows").over(Window.partitionBy(label)),
        }
    ).withColumn(
        "quota",
        F.floor(F.col("class_rows").cast("decimal(38,0)") * F.lit(frac) + F.lit(Decimal("0.5"))).cast("bigint"),
    )
    # At most two labels x 2^16 buckets: a bounded table, safe to broadcast.
    marked = distinct.join(F.broadcast(per_bucket), [label, "bucket"])
    full = F.col("before") + F.col("bucket_rows") <= F.col("quota")
    none = F.col("before") >= F.col("quota")
    settled = marked.where(full | none).withColumn("test_rows", F.when(full, F.col("rows")).otherwise(F.lit(0)))
    cut = marked.where(~(full | none))
    in_bucket = Window.partitionBy(label, "bucket").orderBy("h", *columns).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cut = cut.withColumn("row_before", F.coalesce(F.sum("rows").over(in_bucket), F.lit(0))).withColumn(
        "test_rows",
        F.greatest(F.lit(0), F.least(F.col("rows"), F.col("quota") - F.col("before") - F.col("row_before"))),
    )
    keep = [*columns, "rows", "test_rows"]
    return settled.select(*keep).unionByName(cut.select(*keep))


def expand_split(counts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of the split: each distinct row repeated ``rows`` times, the first ``test_rows`` as test.

    A heavily repeated row is first cut into chunks of at most ``EXPAND_CHUNK`` copies that are
    spread over tasks by hash, so no single task generates all of its copies.
    """
    columns = columns or SPLIT_COLUMNS
    chunks = counts.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / EXPAND_CHUNK).cast("bigint")))
    ).withColumns(
        {
            "start": F.col("chunk") * EXPAND_CHUNK,
            "size": F.least(F.lit(EXPAND_CHUNK), F.col("rows") - F.col("chunk") * EXPAND_CHUNK),
        }
    )
    spread = chunks.repartition(*[F.col(c) for c in columns], F.col("chunk"))
    copies = spread.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("size").cast("bigint"))))
    return copies.select(*columns, ((F.col("start") + F.col("copy")) <= F.col("test_rows")).alias("is_test"))


def training_counts(counts: DataFrame, score: str, label: str = LABEL, test: bool = False) -> DataFrame:
    """Rows per (score value, label) of the training (or test) part of a split."""
    w = F.col("test_rows") if test else F.col("rows") - F.col("test_rows")
    return (
        counts.where(F.col(score).isNotNull())
        .groupBy(F.col(score), F.col(label))
        .agg(F.sum(w).alias("weight"))
        .where(F.col("weight") > 0)
    )


class OneClassError(ValueError):
    """Training rows hold one class only, so no model has a best fit."""


def fit_score_model(
    data: DataFrame,
    score: str | list[str],
    label: str = LABEL,
    weight: str = "weight",
    inverse_strength: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> tuple[PipelineModel, int]:
    """Fit P(label = 1) = 1 / (1 + exp(-(b0 + b1 * score))) on the unscaled score, or on several scores.

    The minimized objective is 0.5 * b1^2 / C + sum of (weighted) log losses, the intercept not
    penalized. MLlib averages the loss over the total weight W, so its L2 parameter is 1 / (C * W);
    standardization is off so the penalty applies to the unscaled coefficient. One class only is an
    error, since the optimum then lies at an infinite intercept.
    """
    scores = [score] if isinstance(score, str) else score
    values = [F.col(c).cast("double").alias(c) for c in (*scores, label)]
    small = data.select(*values, weight)
    small = small.repartition(1).cache()
    stats = small.agg(
        F.sum(weight).alias("w"),
        F.sum(F.when(F.col(label) == 1, F.col(weight))).alias("pos"),
        F.sum(F.when(F.col(label) == 0, F.col(weight))).alias("neg"),
    ).first()
    total = int(stats["w"] or 0)
    if not stats["pos"] or not stats["neg"]:
        small.unpersist()
        raise OneClassError(f"cannot fit a model of {score}: the data holds one class only")
    assembler = VectorAssembler(inputCols=scores, outputCol="features", handleInvalid="skip")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        weightCol=weight,
        regParam=1.0 / (inverse_strength * total),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    model = Pipeline(stages=[assembler, lr]).fit(small)
    small.unpersist()
    return model, total


def coefficients(model: PipelineModel) -> tuple[float, float]:
    lr = model.stages[-1]
    return float(lr.coefficients[0]), float(lr.intercept)


def predict_probability(model: PipelineModel, df: DataFrame, name: str = "probability") -> DataFrame:
    """Add the predicted probability of the positive class as a double column."""
    out = model.transform(df)
    extra = [c for c in ("features", "rawPrediction", "probability", "prediction") if c not in df.columns]
    return out.withColumn("_p", vector_to_array("probability")[1]).drop(*extra).withColumnRenamed("_p", name)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model so that it reloads for batch scoring; an earlier model there is replaced."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
