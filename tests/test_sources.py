"""Delivery line parsing, delimited files with and without headers, ZIP archives, and the clustered layout."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from scorelens.plans import deliveries
from scorelens.schemas import LOAN_FIELDS
from scorelens.sources import archives
from scorelens.sources import delimited as D

NAMES = [f"Field {i}" for i in range(1, 30)]
HEADER = "|".join(NAMES)
# A made-up delivery line with the 29 fields in order.
GOOD = "100000000001|062024|Lender|Servicer|5.500|5.500|177000.00|162477.83|360|052020|072020|48||68.00|2|33.00|692|700|N|P|SF|1|I|AR|533||R|00|N"


def _lines(spark, texts):
    rows = [("f.psv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_number long, line string")


def test_parse_rules(spark):
    texts = [
        HEADER,
        GOOD,
        GOOD + "\r",
        "",
        "   ",
        GOOD + "|",
        GOOD.replace("177000.00", "177,000.00"),
        GOOD.replace("|692|", "|6X2|"),
        GOOD.replace("062024", "132024"),
        GOOD[:40],
    ]
    parsed = D.parse_lines(_lines(spark, texts), NAMES).orderBy("line_number").collect()
    assert [(r.status, r.reason) for r in parsed] == [
        ("header", None),
        ("valid", None),
        ("valid", None),
        ("rejected", "blank"),
        ("rejected", "blank"),
        ("rejected", "field_count"),
        ("rejected", "bad_value"),
        ("rejected", "bad_value"),
        ("rejected", "bad_value"),
        ("rejected", "field_count"),
    ]
    good = parsed[1]
    assert good.loan_identifier == 100000000001 and str(good.reporting_period) == "2024-06-01"
    assert good.original_ltv is None and good.mortgage_insurance_pct is None and good.zip3 == "533"
    assert parsed[2].modification_flag == "N"
    assert len(LOAN_FIELDS) == 29


def test_delimited_files_with_and_without_header(spark, scratch):
    with open(os.path.join(scratch, "a.psv"), "w") as fh:
        fh.write("\n".join([HEADER, GOOD, GOOD.replace("100000000001", "100000000002")]))
    with open(os.path.join(scratch, "b.psv"), "w") as fh:
        fh.write("\n".join([GOOD.replace("100000000001", "100000000003"), "junk"]))
    parsed = D.read_delimited_files(spark, scratch, NAMES)
    rows = D.typed_rows(parsed, ["source_file"]).collect()
    assert sorted((r.source_file, r.loan_identifier) for r in rows) == [
        ("a.psv", 100000000001),
        ("a.psv", 100000000002),
        ("b.psv", 100000000003),
    ]


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_loan_member_choice():
    assert archives.loan_member(["notes.txt", "a.csv", "b.csv"]) == "a.csv"
    assert archives.loan_member(["notes.txt", "CIRT_2024.txt"]) == "CIRT_2024.txt"
    assert archives.loan_member(["notes.txt"]) is None


def test_zip_lines(spark, scratch):
    _zip(os.path.join(scratch, "d1.psv.zip"), [("notes.txt", "x"), ("d1.csv", "l1\nl2\r\n\nl4")])
    rows = archives.read_zip_lines(spark, scratch).orderBy("line_number").collect()
    assert [(r.source_file, r.line_number, r.line) for r in rows] == [
        ("d1.psv", 1, "l1"),
        ("d1.psv", 2, "l2\r"),
        ("d1.psv", 3, ""),
        ("d1.psv", 4, "l4"),
    ]


def test_zip_without_loan_member_fails(spark, scratch):
    _zip(os.path.join(scratch, "bad.zip"), [("notes.txt", "x")])
    with pytest.raises(Exception, match="no loan file"):
        archives.read_zip_lines(spark, scratch).collect()


def test_clustered_layout_prunes_and_skips(spark, sf001):
    from scorelens.plans import pipeline

    df = pipeline.clustered_comparison_write(spark, sf001)
    plan = df.where("acquisition_quarter = '2020Q1' AND fico_score BETWEEN 700 AND 720")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "acquisition_quarter" in plan
    assert "PushedFilters" in plan and "fico_score" in plan
    files = df.inputFiles()
    assert all("acquisition_quarter=" in f for f in files)


def test_zip_lines_in_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "BATCH_LINES", 2)
    for text in ("", "a", "a\n", "a\nb\nc", "\n\n", "a\rb\r\nc\n"):
        _zip(os.path.join(scratch, "x.zip"), [("x.csv", text)])
        with zipfile.ZipFile(os.path.join(scratch, "x.zip")) as archive:
            assert sum(archives._line_batches(archive, "x.csv", "utf-8"), []) == text.split("\n")


def test_score_files(spark, scratch):
    # Made-up score records, the last four of them broken.
    head = "loan_identifier|acquisition_quarter|vs4_current_method|vs4_trimerge|vs4_bimerge_lowest|vs4_bimerge_median|vs4_bimerge_highest"
    good = ["1| 2020q1 |700|701|702|703|704", '2|""|9999||1|2|3', "3||1|2|3|4|5", '4|"a|""b""\nc"|1|2|3|4|5']
    bad = ["5|2020Q1|700", "6|2020Q1|700|7x1|702|703|704", "|2020Q1|1|2|3|4|5", "7|q|1|2|3|4|5|6"]
    for name, lines in {"a.txt": good, "b.txt": bad}.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join([head, *lines]) + "\n")
    files = [os.path.join(scratch, name) for name in ("a.txt", "b.txt")]
    rows = deliveries.scan_score_files(spark, files, f"{scratch}/bad").orderBy("loan_identifier").collect()
    assert [(r.loan_identifier, r.acquisition_quarter) for r in rows] == [
        (1, " 2020q1 "),
        (2, ""),
        (3, None),
        (4, 'a|"b"\nc'),
    ]
    assert tuple(rows[1])[2:] == (9999, None, 1, 2, 3)
    quarantined = spark.read.parquet(f"{scratch}/bad").collect()
    assert sorted((r.source_file, r.rejected) for r in quarantined) == sorted(("b.txt", line) for line in bad)


def test_archives_are_read_by_path_whatever_their_size(spark, scratch):
    """The archive begins after 3 GB that take no disk space; its path has characters that URIs escape."""
    folder = os.path.join(scratch, "July 2024 #1%20")
    os.makedirs(folder)
    lines = [f"{i}|é" for i in range(120_000)]
    with open(os.path.join(folder, "large.psv.zip"), "wb") as file:
        file.seek(3 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("notes.txt", "notes")
            archive.writestr("loans.csv", "\n".join(lines))
    got = archives.read_zip_lines(spark, folder)
    rows = got.orderBy("line_number").collect()
    assert [r.line for r in rows] == lines
    assert {r.source_file for r in rows} == {"large.psv"}


def test_archives_elsewhere_are_read_by_spark(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "small.psv.zip"), "w") as archive:
        archive.writestr("loans.csv", "a\nb\n")
    by_path = archives.read_zip_lines(spark, scratch)
    by_spark = archives.read_zip_lines(spark, scratch, opened_by_path=())
    assert sorted(by_path.collect()) == sorted(by_spark.collect()) and by_path.count() == 3
