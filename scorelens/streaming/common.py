"""Pieces shared by the streaming jobs: file sources, idempotent batch output and versions.

Every job keeps its progress in a checkpoint folder. Output written from ``foreachBatch`` goes to a
folder named after the batch id and replaces that folder, so a batch replayed after a restart
rewrites exactly what it wrote before: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorelens.sources import tables
from scorelens.sources.parquet import is_complete


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream the whole of table ``name``.

    A table stored as a folder of part files is streamed from that folder. A table stored as one file
    is streamed from the folder that holds it, since a stream reads folders only.
    """
    path, fs = _fs(spark, tables.table_path(data_dir, name))
    if fs.getFileStatus(path).isDirectory():
        return tables.table_path(data_dir, name), "*.parquet"
    return data_dir, f"{name}.parquet"


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files matching ``glob`` in ``folder`` as a stream.

    A batch takes all files that have arrived, or ``files_per_batch`` at most: each batch of an upsert or
    a summary costs a pass over the table it maintains, so fewer, larger batches are cheaper.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    reader = reader.option("maxFilesPerTrigger", files_per_batch or 1_000_000)
    return reader.parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All completed batch folders under ``root`` as one table (the batch column dropped)."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch=*").select(*schema.names)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely."""
    return _exists(spark, path) and is_complete(spark, path)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:012d}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest completely written version under ``root`` (below ``below`` if given)."""
    if not _exists(spark, root):
        return None
    p, fs = _fs(spark, root)
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        v = int(name.split("=", 1)[1])
        if below is not None and v >= below:
            continue
        if is_complete(spark, version_path(root, v)) and (best is None or v > best):
            best = v
    return best


def run_available(query_builder, checkpoint: str):
    """Start a streaming query over everything available now, wait for it, and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
