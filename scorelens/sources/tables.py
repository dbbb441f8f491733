"""Read the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as Parquet, with its declared schema when known.

    A declared schema skips schema merging and pins column types; Parquet still prunes columns and
    pushes filters into the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_snapshots")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vantage_scores")


def glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_glossary")


def loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_lines")
