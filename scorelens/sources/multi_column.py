"""A table layout that serves filters on any of several columns.

Each column's values are cut into steps that hold about equally many rows. The steps' binary digits, taken
in turn from all columns, make one number: a place on a space-filling curve. Files hold ranges of that
number, so each covers a narrow part of every column, and Parquet's bounds let a filter on any one of the
columns skip files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Binary digits per column: its values are cut into two to this power steps.
DIGITS = 4


def _cuts(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """For each column the values at which a new step begins, at most ``2 ** DIGITS``."""
    steps = 1 << DIGITS
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    numbers = [c for c in columns if c not in text]
    shares = [i / steps for i in range(1, steps)]
    cuts: dict[str, list] = {}
    if numbers:
        found = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in numbers]).first()
        cuts |= {c: sorted(set(found[c] or [])) for c in numbers}
    for column in text:
        # Frequent values get a step of their own; fewer than ``steps`` can hold more than such a share of rows.
        counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        total = F.lit(df.count() / steps)
        cuts[column] = sorted(row[0] for row in counts.where(F.col("rows") > total).select(column).collect())
    return cuts


def curve_place(df: DataFrame, columns: list[str]) -> Column:
    """A row's place on the curve through ``columns``. Missing values lie in a column's first step."""
    steps = {}
    for column, cuts in _cuts(df, columns).items():
        passed = sum((F.when(F.col(column) >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
        # Columns with few steps spread them over all digits, so that the first digits tell them apart too.
        steps[column] = F.floor(passed * (1 << DIGITS) / (len(cuts) + 1)).cast("int")
    place = F.lit(0)
    for digit in reversed(range(DIGITS)):
        for column in columns:
            place = place * 2 + F.shiftright(steps[column], digit).bitwiseAND(F.lit(1))
    return place


def write_for_lookups(df: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Write a stored table ``df`` in order of the curve through ``columns``, replacing what was at ``path``."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("place on the curve", curve_place(df, columns))
    ordered = placed.repartitionByRange(n, "place on the curve", *columns).sortWithinPartitions("place on the curve", *columns)
    ordered.drop("place on the curve").write.mode("overwrite").parquet(path)
