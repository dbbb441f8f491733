"""Parsing pipe-delimited loan delivery lines into typed loan rows.

A delivery line holds the glossary's fields in order, separated by ``|``. The parser is a single
projection of built-in expressions (split, regular expressions, casts), so it runs inside generated
code on every executor and the same rules serve batch ingest, file scans and streams.

Rules: one trailing carriage return is removed; a line equal to the glossary names joined by ``|`` is
a header and is skipped; a data line is valid when it has exactly as many fields as the glossary and
every non-empty field parses and fits its type. Empty fields are NULL. Every other line is rejected
with one reason: ``blank``, ``field_count`` or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.schemas import LOAN_FIELDS, SCORE_COLUMNS, VANTAGE_SCORES

WHOLE = r"^[+-]?[0-9]+$"
# A decimal with no more significant decimals than {scale}.
DECIMAL = r"^[+-]?([0-9]+([.][0-9]{{0,{scale}}}0*)?|[.](?=[0-9])[0-9]{{0,{scale}}}0*)$"
MONTH = r"^(0[1-9]|1[0-2])[0-9]{4}$"

# Stands for a quoted empty field while reading, so that it stays apart from a missing value.
EMPTY_TEXT = "\u0000"

VALID, HEADER, REJECTED = "valid", "header", "rejected"


def header_line(field_names: list[str]) -> str:
    return "|".join(field_names)


def _parse_field(raw: Column, dtype: T.DataType) -> Column:
    """The typed value of one non-empty field, NULL when it does not parse or fit."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(raw.rlike(WHOLE), raw.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(DECIMAL.format(scale=dtype.scale)), raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(
            raw.rlike(MONTH),
            F.make_date(F.substring(raw, 3, 4).cast("int"), F.substring(raw, 1, 2).cast("int"), F.lit(1)),
        )
    return raw


def parse_lines(lines: DataFrame, field_names: list[str], line_col: str = "line") -> DataFrame:
    """Add ``status``, ``reason`` and the typed loan columns to a frame of raw lines.

    ``field_names`` are the glossary's names in position order; field i is typed as the loan table's
    column i.
    """
    if len(field_names) != len(LOAN_FIELDS):
        raise ValueError(f"glossary lists {len(field_names)} fields, the loan table has {len(LOAN_FIELDS)}")
    raw_line = F.col(line_col)
    text = F.when(raw_line.endswith("\r"), F.expr(f"substring({line_col}, 1, char_length({line_col}) - 1)")).otherwise(
        raw_line
    )
    staged = lines.withColumn("_text", text).withColumn("_parts", F.split(F.col("_text"), r"\|", -1))
    # Each stage reads the columns of the one before, so no field is parsed twice.
    values = staged.select(
        "*",
        *[F.when(F.get(F.col("_parts"), i) != "", _parse_field(F.get(F.col("_parts"), i), dt)).alias(f"_v{i}")
          for i, (_, dt) in enumerate(LOAN_FIELDS)],
    )
    bad = [
        (F.get(F.col("_parts"), i) != "") & F.col(f"_v{i}").isNull()
        for i, (_, dt) in enumerate(LOAN_FIELDS)
        if not isinstance(dt, T.StringType)
    ]
    flags = values.select(
        "*",
        (F.col("_text") == F.lit(header_line(field_names))).alias("_header"),
        F.col("_text").rlike(r"^\s*$").alias("_blank"),
        (F.size("_parts") == len(LOAN_FIELDS)).alias("_count_ok"),
        F.coalesce(F.greatest(*bad), F.lit(False)).alias("_bad"),
    )
    status = (
        F.when(F.col("_header"), HEADER)
        .when(~F.col("_blank") & F.col("_count_ok") & ~F.col("_bad"), VALID)
        .otherwise(REJECTED)
    )
    reason = (
        F.when(F.col("_header"), F.lit(None))
        .when(F.col("_blank"), "blank")
        .when(~F.col("_count_ok"), "field_count")
        .when(F.col("_bad"), "bad_value")
    )
    judged = flags.select("*", status.alias("status"), reason.cast("string").alias("reason"))
    typed = judged.select(
        *lines.columns,
        "status",
        "reason",
        *[F.when(F.col("status") == VALID, F.col(f"_v{i}")).cast(dt).alias(n) for i, (n, dt) in enumerate(LOAN_FIELDS)],
    )
    # A filter on the result must not be moved before the parsing, which would then run once per field.
    return typed.select(F.inline(F.array(F.struct("*"))))


def typed_rows(parsed: DataFrame, extra: list[str]) -> DataFrame:
    """Valid lines as loan rows: the 29 loan columns, then ``extra`` columns of the line."""
    return parsed.where(F.col("status") == VALID).select(*[n for n, _ in LOAN_FIELDS], *extra)


def rejected_lines(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected lines with their identifying columns, reason and raw text."""
    return parsed.where(F.col("status") == REJECTED).select(*keys, "reason", "line")


def read_delimited_files(
    spark: SparkSession, paths: str | list[str], field_names: list[str]
) -> DataFrame:
    """Parse pipe-delimited delivery files into ``source_file`` + raw lines + typed columns.

    Files are read as text split at newline characters only, and parsed with the same rules as
    delivered lines, so a file's first line is dropped only when it is the header; files with and
    without a header can be read together. ``source_file`` is the file's name.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    return parse_lines(lines, field_names)


def read_score_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of the vendor's pipe-delimited score files: ``source_file``, ``rejected``, the score columns.

    Each file starts with a header. Fields may be quoted and then hold pipes, quotes and line breaks; an
    empty field is NULL, a quoted empty one is empty text. ``rejected`` is the text of a record that does
    not have the declared columns or lacks its key, and NULL for all others. Since records can span
    lines, a file is read by one task.
    """
    declared = T.StructType([*VANTAGE_SCORES.fields, T.StructField("_corrupt", T.StringType())])
    reader = spark.read.schema(declared).options(
        sep="|",
        header=True,
        multiLine=True,
        escape='"',
        emptyValue=EMPTY_TEXT,
        columnNameOfCorruptRecord="_corrupt",
        columnPruning=False,
    )
    quarter = F.col("acquisition_quarter")
    no_key = F.when(F.col("loan_identifier").isNull(), F.to_csv(F.struct(*SCORE_COLUMNS), {"sep": "|"}))
    return (
        reader.csv(paths)
        .select(
            F.col("_metadata.file_name").alias("source_file"),
            F.coalesce("_corrupt", no_key).alias("rejected"),
            *SCORE_COLUMNS,
        )
        .withColumn("acquisition_quarter", F.when(quarter == EMPTY_TEXT, "").otherwise(quarter))
    )
