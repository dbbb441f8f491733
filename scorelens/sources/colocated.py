"""Tables stored by key, so that joins on that key read matching parts together and shuffle nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_by_key(df: DataFrame, table: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` under ``path`` as catalog table ``table`` in buckets of ``key``, and return that table.

    Tables to be joined need equally many buckets; by default as many as a shuffle has partitions. Each
    bucket's rows arrive sorted in one file. Rows without a key join with nothing: all tasks share them, so
    that no task writes them alone. A table or folder that exists already is an error.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key), F.xxhash64(*df.columns).cast(df.schema[key].dataType))
    writer = df.repartition(n, place).sortWithinPartitions(key).write.format("parquet").option("path", path)
    writer.mode("error").bucketBy(n, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)
