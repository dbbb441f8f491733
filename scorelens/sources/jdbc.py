"""JDBC sink and source for the merged table and the cohort read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per INSERT batch.
BATCH_SIZE = 10_000


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = BATCH_SIZE,
    connections: int | None = None,
) -> None:
    """Drop and recreate ``table`` with every row and column of ``df``, inserted in batches.

    Overwrite without truncation makes Spark drop and recreate the table; each task inserts its rows
    over its own connection, ``connections`` bounding how many write at once.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=properties or {})


def table_row_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """COUNT(*) of a database table, computed by the database."""
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT COUNT(*) AS n FROM {table}")
        .options(**(properties or {}))
        .load()
    )
    return int(df.first()[0])


def load_verification(source: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """One row: source rows, target rows after the load, and whether they match."""
    spark = source.sparkSession
    source_rows = source.count()
    target_rows = table_row_count(spark, url, table, properties)
    return spark.createDataFrame(
        [(source_rows, target_rows, source_rows == target_rows)],
        "source_rows bigint, target_rows bigint, matches boolean",
    )


def read_cohort(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "loan_identifier",
    fico: str = "borrower_credit_score_at_origination",
    vs4: str = "vs4_trimerge",
    status: str = "current_loan_delinquency_status",
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read key, FICO, VS4 and status with the non-null and range filters evaluated by the database.

    The read is split into ``partitions`` parallel range queries over the loan key, bounded by the
    key's minimum and maximum as reported by the database.
    """
    props = properties or {}
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    where = (
        f"{fico} IS NOT NULL AND {vs4} IS NOT NULL AND {status} IS NOT NULL "
        f"AND {fico} BETWEEN 300 AND 850 AND {vs4} BETWEEN 300 AND 850"
    )
    subquery = f"(SELECT {key}, {fico}, {vs4}, {status} FROM {table} WHERE {where}) cohort_rows"
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        lo, hi = 0, 0
    df = spark.read.jdbc(
        url,
        subquery,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=partitions,
        properties=props,
    )
    return df.select(
        F.col(key).alias("loan_identifier"),
        F.col(fico).cast("int").alias("fico_score"),
        F.col(vs4).cast("int").alias("vs4_trimerge"),
        F.col(status).alias("delinquency_status"),
    )
