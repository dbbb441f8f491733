"""Reading ZIP delivery archives into lines.

An archive cannot be split, so parallelism is across archives: Spark lists them, and a Python task opens
each by its path, reads the directory at its end, and unpacks the loan-file member as a stream of lines. Only
a read buffer and one batch of lines are held in memory, whatever the archive's size. Everything downstream
is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The archive reader runs on executors; shipping this module's functions by value means executors
# need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# Lines handed to Spark per Arrow batch.
BATCH_LINES = 50_000
# Bytes fetched from an archive at a time.
READ_BYTES = 8 << 20
# File systems whose archives are opened by path. Add hdfs where the executors have its native client.
OPENED_BY_PATH = ("file", "s3", "s3a", "gs")


def loan_member(names: list[str], marker: str = "CIRT", suffix: str = ".csv") -> str | None:
    """The first member whose name ends with ``suffix`` or contains ``marker`` (case-sensitive)."""
    for name in names:
        if name.endswith(suffix) or marker in name:
            return name
    return None


def archive_source_name(path: str) -> str:
    """The delivered file name of an archive: its file name without a trailing ``.zip``."""
    base = posixpath.basename(path)
    return base[: -len(".zip")] if base.endswith(".zip") else base


def open_by_path(path: str) -> BinaryIO:
    """The file at a path as Spark names it, open for reading anywhere in it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        opened = fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    else:
        bucket, _, key = rest.lstrip("/").partition("/")
        system, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{bucket}")
        opened = system.open_input_file(posixpath.join(root, key))
    return io.BufferedReader(opened, READ_BYTES)


def _line_batches(archive: zipfile.ZipFile, member: str, encoding: str) -> Iterator[list[str]]:
    """The member's lines in batches, split at newline characters only; an empty last line counts."""
    with archive.open(member) as packed, io.TextIOWrapper(packed, encoding=encoding, newline="\n") as text:
        batch, ended = [], True
        for line in text:
            ended = line.endswith("\n")
            batch.append(line[:-1] if ended else line)
            if len(batch) == BATCH_LINES:
                yield batch
                batch = []
        if ended:
            batch.append("")
        if batch:
            yield batch


def _archive_lines(marker: str, suffix: str, encoding: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = batch["content"] if "content" in batch else [None] * len(batch)
            for path, content in zip(batch["path"], contents):
                packed = open_by_path(path) if content is None else io.BytesIO(content)
                with packed, zipfile.ZipFile(packed) as archive:
                    member = loan_member(archive.namelist(), marker, suffix)
                    if member is None:
                        raise ValueError(f"archive {path} holds no loan file member")
                    source, start = archive_source_name(path), 1
                    for lines in _line_batches(archive, member, encoding):
                        numbers = range(start, start + len(lines))
                        yield pd.DataFrame({"source_file": source, "line_number": numbers, "line": lines})
                        start += len(lines)

    return extract


def read_zip_lines(
    spark: SparkSession,
    paths: str | list[str],
    marker: str = "CIRT",
    suffix: str = ".csv",
    encoding: str = "utf-8",
    glob: str = "*.zip",
    opened_by_path: tuple[str, ...] = OPENED_BY_PATH,
) -> DataFrame:
    """One row per line of each archive's loan-file member: ``source_file, line_number, line``.

    Lines are split at newline characters only, so a trailing carriage return stays on its line.
    An archive without a loan-file member fails the job. In file systems other than ``opened_by_path`` Spark
    itself reads the archives; each is then held whole and may have 2 GB at most.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths)
    by_path = {urlsplit(file).scheme for file in files.inputFiles()} <= set(opened_by_path)
    columns = ["path"] if by_path else ["path", "content"]
    return files.select(*columns).mapInPandas(_archive_lines(marker, suffix, encoding), LINES)
