"""Parquet sinks: a plain dataset, and a table laid out for data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there; ``files`` caps the file count.

    By default every task writes its own file in parallel; asking for one file funnels the write
    through one task and is meant for small results only.
    """
    if files:
        df = df.coalesce(files)
    df.write.mode("overwrite").parquet(path)


def write_sorted(df: DataFrame, path: str, sort_by: tuple[str, ...], partitions: int | None = None) -> None:
    """Write rows ordered by ``sort_by`` over all files, so that each file covers a narrow range of them.

    Parquet's bounds then let a filter on the first columns skip most files. Values stay in the files, so
    empty text and missing values remain apart.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in sort_by]).sortWithinPartitions(*sort_by)
    ordered.write.mode("overwrite").parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str = "acquisition_quarter",
    sort_by: tuple[str, ...] = ("fico_score", "vs4_trimerge"),
    partitions: int | None = None,
) -> None:
    """Write one folder per ``partition_by`` value, each file sorted by ``sort_by``.

    Rows are range-partitioned on (partition column, sort columns), so a large quarter is spread over
    several tasks by FICO range instead of landing in one, and each file covers a narrow FICO range:
    Parquet min/max statistics then let a FICO-range filter skip whole files and row groups, while a
    quarter filter reads only that quarter's folder. Empty text shares the folder of missing values; see
    ``required_partition``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [partition_by, *sort_by]
    laid_out = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys]).sortWithinPartitions(*keys)
    laid_out.write.mode("overwrite").partitionBy(partition_by).parquet(path)


def required_partition(table: DataFrame, partition_by: str = "acquisition_quarter") -> DataFrame:
    """Give back the empty text of a partition column whose value is required.

    Folder names cannot tell empty text from a missing value, and both are read as NULL.
    """
    return table.fillna("", [partition_by])


def read_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its job wrote the ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))
