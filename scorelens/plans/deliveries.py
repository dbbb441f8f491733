"""Jobs over monthly deliveries: parsing raw lines, and applying them to the loan and comparison tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import comparison as CT
from scorelens.operators import snapshots as SN
from scorelens.operators.merge import KEY
from scorelens.schemas import COMPARISON_COLUMNS, LOAN_COLUMNS, LOAN_FIELDS, SCORE_COLUMNS
from scorelens.session import Workspace, fresh_path, materialize, remove_folder
from scorelens.sources import catalog
from scorelens.sources import delimited as D
from scorelens.sources import parquet as PQ
from scorelens.sources import tables
from scorelens.streaming import common as versions

LINE_KEYS = ["source_file", "line_number"]
# Order of the rows in the published comparison table.
COMPARISON_ORDER = ("acquisition_quarter", "fico_score", "vs4_trimerge")
AUDIT_TIMES = ["created_at", "updated_at"]


def glossary_fields(spark: SparkSession, data_dir: str) -> list[str]:
    """Glossary display names in position order, as delivered (used for header detection)."""
    return field_names(tables.glossary(spark, data_dir))


def field_names(glossary: DataFrame) -> list[str]:
    return [r["field_name"] for r in glossary.select("position", "field_name").orderBy("position").collect()]


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.loan_lines(spark, data_dir)
    return D.parse_lines(lines, glossary_fields(spark, data_dir))


@dataclass
class IngestReport:
    read: int
    header: int
    valid: int
    quarantined: int


def run_delivery_ingest(parsed: DataFrame, output_dir: str) -> IngestReport:
    """Write valid typed rows to ``output_dir/rows`` and rejected lines to ``output_dir/quarantine``.

    The rows' own write counts the lines that pass through it, so the report costs no pass of its own and
    nothing is kept on the executors between the two writes.
    """
    counts = Observation("delivered lines")
    watched = parsed.observe(
        counts,
        F.count(F.lit(1)).alias("read"),
        *[
            F.count_if(F.col("status") == status).alias(name)
            for name, status in (("header", D.HEADER), ("valid", D.VALID), ("quarantined", D.REJECTED))
        ],
    )
    rows = D.typed_rows(watched, ["source_file", "delivered_at", "line_number"])
    rows.write.mode("overwrite").parquet(f"{output_dir}/rows")
    D.rejected_lines(parsed, LINE_KEYS).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return IngestReport(**counts.get)


def loan_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan rows of every valid delivery line, written as a table and read back."""
    out = fresh_path(spark, "delivery-ingest")
    run_delivery_ingest(parsed_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/rows")


def delivery_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivery lines per file and reason."""
    rejected = parsed_lines(spark, data_dir).where(F.col("status") == D.REJECTED)
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("line_count"))


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivery rows in the loan table's columns (line number dropped)."""
    return D.typed_rows(parsed_lines(spark, data_dir), ["source_file", "delivered_at"]).select(*LOAN_COLUMNS)


def loan_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table reduced to one current row per loan."""
    return SN.current_rows(tables.loans(spark, data_dir))


def publish_version(df: DataFrame, root: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table under ``root``, in order of ``sort_by``, and read it back.

    Readers take the newest complete version, so they see the old table or the new one, never a mix, and
    a write that stops half way changes nothing.
    """
    spark = df.sparkSession
    latest = versions.latest_version(spark, root)
    path = versions.version_path(root, 0 if latest is None else latest + 1)
    if sort_by:
        PQ.write_sorted(df, path, sort_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_comparison(
    rows: DataFrame, root: str, database: str = "scorelens", table: str = "credit_score_comparison"
) -> DataFrame:
    """Write the comparison table's next version under ``root`` and move the catalog's table and views to it."""
    publish_version(rows.select(*COMPARISON_COLUMNS), root, COMPARISON_ORDER)
    spark = rows.sparkSession
    newest = versions.version_path(root, versions.latest_version(spark, root))
    return catalog.publish_comparison_table(spark, newest, database, table)


def current_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the table under ``root``, or None if it has none."""
    latest = versions.latest_version(spark, root)
    return None if latest is None else spark.read.parquet(versions.version_path(root, latest))


def run_snapshot_upsert(existing: DataFrame, delivered: DataFrame, table: str) -> DataFrame:
    """Apply a delivery to the versioned loan table and return the inserted, updated and unchanged counts.

    ``existing`` gives the first version where the table has none yet.
    """
    before = current_version(existing.sparkSession, table)
    if before is None:
        before = publish_version(SN.current_rows(existing), table)
    return SN.upsert_counts(before, publish_version(SN.snapshot_update(before, delivered), table))


def loan_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_path(spark, "loan-snapshots")
    run_snapshot_upsert(tables.loans(spark, data_dir), delivered_rows(spark, data_dir), table)
    return current_version(spark, table)


def delivered_comparison(
    delivered: DataFrame, scores: DataFrame, batch_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined comparison rows of a delivery; scores of other loans are left out before shuffling."""
    known, _ = SN.split_by_keys(scores, delivered, KEY)
    return CT.build_comparison_rows(delivered, known, batch_time)


def comparison_batch(
    spark: SparkSession, data_dir: str, batch_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined comparison rows built from the delivery, with the batch time as load time."""
    return delivered_comparison(delivered_rows(spark, data_dir), tables.scores(spark, data_dir), batch_time)


def run_comparison_upsert(
    existing: DataFrame,
    batch: DataFrame,
    quarantined: DataFrame,
    batch_time: datetime,
    root: str,
    database: str = "scorelens",
) -> DataFrame:
    """Merge a batch into the published comparison table; return inserted, updated and unchanged counts.

    Its versions lie under ``root/table``, and ``existing`` gives the first where there is none yet. The
    catalog's table and both views change to the new version in one step.
    Rows of the batch that break a rule change nothing and are added to ``root/quarantine``.
    """
    table = f"{root}/table"
    before = current_version(existing.sparkSession, table)
    if before is None:
        before = publish_comparison(existing, table, database)
    batch = materialize(batch, "comparison-batch")
    quarantined.withColumn("batch_time", F.lit(batch_time)).write.mode("append").parquet(f"{root}/quarantine")
    counts = materialize(SN.comparison_upsert_counts(before, batch), "comparison-counts")
    publish_comparison(SN.comparison_upsert(before, batch, batch_time), table, database)
    return counts


def comparison_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison table after merging in rows built from the next monthly delivery."""
    root = fresh_path(spark, "comparison-upsert")
    batch_time = datetime.now(timezone.utc)
    existing, _ = CT.build_comparison_rows(tables.loans(spark, data_dir), tables.scores(spark, data_dir), batch_time)
    run_comparison_upsert(existing, *comparison_batch(spark, data_dir, batch_time), batch_time, root)
    return current_version(spark, f"{root}/table")


def delivery_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan column, how many loans' values the delivery changes, to catch changes in fields that should never change."""
    columns = [name for name, _ in LOAN_FIELDS if name != KEY]
    return SN.field_changes(tables.loans(spark, data_dir), delivered_rows(spark, data_dir), columns)


def run_file_withdrawal(
    loans: DataFrame, scores: DataFrame, delivered: DataFrame, source_file: str, root: str, database: str = "scorelens"
) -> DataFrame:
    """Take one delivered file back from the published comparison table; return removed, restored and unchanged counts.

    ``loans`` and ``scores`` are the tables from before any delivery, ``delivered`` the valid rows of all
    files. Only loans that the file names can differ, so only their rows are built anew, from what is left.
    Loans that no other source has are removed, others get back the values they would have without the
    file. If nothing differs, as for a file withdrawn before, no new version is written.
    """
    spark, table, now = loans.sparkSession, f"{root}/table", datetime.now(timezone.utc)
    from_file = F.col("source_file") == source_file
    values = [c for c in COMPARISON_COLUMNS if c not in AUDIT_TIMES]
    with Workspace(spark, "withdrawal") as work:
        named = work.store(delivered.where(from_file).select(KEY).distinct(), "loans")
        of_loans = lambda rows: rows.join(named, KEY, "left_semi")
        known = work.store(of_loans(scores), "scores")
        first, _ = CT.build_comparison_rows(of_loans(loans), known, now)
        others, _ = CT.build_comparison_rows(of_loans(delivered.where(~from_file)), known, now)
        without = SN.comparison_upsert(first, others, now)
        current = current_version(spark, table)
        keys = named.select(F.col(KEY).cast("string"))
        row = lambda name: F.struct(*[F.struct(*values).alias("values"), *AUDIT_TIMES]).alias(name)
        old = current.join(keys, KEY, "left_semi").select(KEY, row("old"))
        both = old.join(without.select(KEY, row("new")), KEY, "full")
        same = F.col("old.values").eqNullSafe(F.col("new.values"))
        created = F.coalesce("old.created_at", "new.created_at")
        changed = both.select(
            F.when(same, F.col("old")).when(
                F.col("new").isNotNull(),
                F.struct(F.col("new.values"), created.alias("created_at"), F.col("new.updated_at")),
            ).alias("row"),
            same.alias("same"),
        )
        changed = work.store(changed, "rows")
        counts = changed.agg(
            F.count_if(F.col("row").isNull()).alias("removed"), F.count_if(F.col("row").isNotNull() & ~F.col("same")).alias("restored")
        ).first()
        if counts["removed"] or counts["restored"]:
            kept = current.join(keys, KEY, "left_anti").select(*COMPARISON_COLUMNS)
            back = changed.where(F.col("row").isNotNull()).select("row.values.*", *[f"row.{c}" for c in AUDIT_TIMES])
            publish_comparison(kept.unionByName(back), table, database)
    unchanged = current_version(spark, table).count() - counts["restored"]
    return spark.createDataFrame([(*counts, unchanged)], "removed long, restored long, unchanged long")


def delivery_file_withdrawal(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """The comparison table after a month's delivery was applied and one of its files, by default the first, taken back."""
    root, batch_time = fresh_path(spark, "file-withdrawal"), datetime.now(timezone.utc)
    loans, scores = tables.loans(spark, data_dir), tables.scores(spark, data_dir)
    delivered = materialize(delivered_rows(spark, data_dir), "delivered-rows")
    existing, _ = CT.build_comparison_rows(loans, scores, batch_time)
    batch, quarantined = delivered_comparison(delivered, scores, batch_time)
    run_comparison_upsert(existing, batch, quarantined, batch_time, root)
    if source_file is None:
        source_file = tables.loan_lines(spark, data_dir).agg(F.min("source_file")).first()[0]
    if source_file is not None:
        run_file_withdrawal(loans, scores, delivered, source_file, root)
    table = f"{root}/table"
    # The version before the last stays for queries that still read it.
    for version in range(versions.latest_version(spark, table) - 1):
        remove_folder(spark, versions.version_path(table, version))
    return current_version(spark, table)


def scan_delivery_files(
    spark: SparkSession, files: str | list[str], field_names: list[str], quarantine: str | None = None
) -> DataFrame:
    """Typed rows of pipe-delimited delivery files, header handled per file.

    Malformed lines are written to the ``quarantine`` folder with their file, reason and text.
    """
    parsed = D.read_delimited_files(spark, files, field_names)
    rejected = D.rejected_lines(parsed, ["source_file"])
    rejected.write.parquet(quarantine or fresh_path(spark, "scan-quarantine"))
    return D.typed_rows(parsed, ["source_file"])


def scan_score_files(spark: SparkSession, files: str | list[str], quarantine: str | None = None) -> DataFrame:
    """Typed rows of the vendor's score files; records that do not fit go to the ``quarantine`` folder."""
    records = materialize(D.read_score_files(spark, files), "score-records")
    rejected = records.where(F.col("rejected").isNotNull()).select("source_file", "rejected")
    rejected.write.parquet(quarantine or fresh_path(spark, "score-quarantine"))
    return records.where(F.col("rejected").isNull()).select(*SCORE_COLUMNS)


def quarter_changes(before: DataFrame, after: DataFrame, batch_time: datetime) -> DataFrame:
    """Per quarter of the comparison table: loans before, inserted and updated, and the mean score gap."""
    quarter, gap = "acquisition_quarter", F.avg("score_difference")
    held = before.select("loan_identifier", F.lit(True).alias("held"))
    replaced = F.col("held") & (F.col("updated_at") == F.lit(batch_time))
    # Rows that the batch did not write were in the table before, and need not be looked up.
    written = F.coalesce(F.col("updated_at") == F.lit(batch_time), F.lit(False))
    new = after.where(written)
    known, _ = SN.split_by_keys(held, new, "loan_identifier")
    looked_up = new.join(known, "loan_identifier", "left")
    now = looked_up.unionByName(after.where(~written).withColumn("held", F.lit(True))).groupBy(quarter).agg(
        F.count_if(F.col("held").isNull()).alias("loans_inserted"),
        F.count_if(replaced).alias("loans_updated"),
        gap.alias("avg_score_diff_after"),
    )
    then = before.groupBy(quarter).agg(F.count(F.lit(1)).alias("loans_before"), gap.alias("avg_score_diff_before"))
    return now.join(then, quarter, "left").select(
        quarter,
        F.coalesce("loans_before", F.lit(0)).cast("bigint").alias("loans_before"),
        "loans_inserted",
        "loans_updated",
        "avg_score_diff_before",
        "avg_score_diff_after",
    )


def run_monthly_delivery(
    loans: DataFrame, comparison: DataFrame, scores: DataFrame, parsed: DataFrame, root: str, database: str = "scorelens"
) -> DataFrame:
    """Apply a month's parsed delivery lines to the loan and comparison tables; report each quarter's change.

    The versioned tables lie under ``root/loans`` and ``root/comparison/table``; ``loans`` and
    ``comparison`` give their first versions. Bad lines go to ``root/delivery/quarantine``, comparison
    rows that break a rule to ``root/comparison/quarantine``. Each table changes in one step, and
    applying a delivery again changes no value but ``updated_at``, so a stopped run is simply repeated.
    """
    spark = loans.sparkSession
    run_delivery_ingest(parsed, f"{root}/delivery")
    delivered = spark.read.parquet(f"{root}/delivery/rows").select(*LOAN_COLUMNS)
    run_snapshot_upsert(loans, delivered, f"{root}/loans")
    table = f"{root}/comparison/table"
    before = current_version(spark, table)
    if before is None:
        before = publish_comparison(comparison, table, database)
    batch_time = datetime.now(timezone.utc)
    batch, quarantined = delivered_comparison(delivered, scores, batch_time)
    run_comparison_upsert(before, batch, quarantined, batch_time, f"{root}/comparison", database)
    return quarter_changes(before, current_version(spark, table), batch_time)


def monthly_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delivered month moved each quarter's score gap, after updating both tables."""
    loans, scores = tables.loans(spark, data_dir), tables.scores(spark, data_dir)
    comparison, _ = CT.build_comparison_rows(loans, scores, datetime.now(timezone.utc))
    root = fresh_path(spark, "monthly-delivery")
    return run_monthly_delivery(loans, comparison, scores, parsed_lines(spark, data_dir), root)
