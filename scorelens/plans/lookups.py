"""Looking up comparison loans by risk segment, from a table stored once for all lookups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.schemas import COMPARISON_COLUMNS, COMPARISON_TABLE
from scorelens.session import Workspace, fresh_path
from scorelens.sources import tables
from scorelens.sources.multi_column import write_for_lookups

LOOKUP_COLUMNS = ["vs4_trimerge", "loan_purpose", "original_ltv", "original_dti"]
# Lower and upper bound, both excluded; None leaves a side open.
Range = tuple[int | Decimal | None, int | Decimal | None]


def store_for_lookups(loans: DataFrame, scores: DataFrame, path: str, files: int | None = None) -> None:
    """Build the comparison rows and store them so that a lookup by any of ``LOOKUP_COLUMNS`` reads few files."""
    valid, _ = CT.build_comparison_rows(loans, scores)
    with Workspace(loans.sparkSession, "lookup-rows") as work:
        write_for_lookups(work.store(valid, "rows"), path, LOOKUP_COLUMNS, files)


def risk_segment(
    table: DataFrame, vs4: Range | None = None, purpose: str | None = None, ltv: Range | None = None, dti: Range | None = None
) -> DataFrame:
    """Rows that meet all given criteria. A missing value meets none; purposes are compared exactly."""
    for column, limits in (("vs4_trimerge", vs4), ("original_ltv", ltv), ("original_dti", dti)):
        if limits is not None:
            low, high = limits
            table = table.where(F.col(column).isNotNull())
            table = table if low is None else table.where(F.col(column) > F.lit(low))
            table = table if high is None else table.where(F.col(column) < F.lit(high))
    return table if purpose is None else table.where(F.col("loan_purpose") == purpose)


def risk_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-out refinances with a low VS4, little equity and high debt, looked up in the stored comparison table."""
    path = fresh_path(spark, "comparison-lookups")
    store_for_lookups(tables.loans(spark, data_dir), tables.scores(spark, data_dir), path)
    table = spark.read.schema(COMPARISON_TABLE).parquet(path).select(*COMPARISON_COLUMNS)
    return risk_segment(table, vs4=(None, 700), purpose="C", ltv=(80, None), dti=(43, None))
