"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow.parquet as pq

TABLES = ["loan_snapshots", "vantage_scores", "field_glossary", "loan_lines", "loan_performance"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_row_key) == sorted(b, key=_row_key)


def _row_key(r: tuple) -> tuple:
    return tuple((x is None, repr(x)) for x in r)


def diff_summary(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    sa, sb = pd.Series([repr(r) for r in a]).value_counts(), pd.Series([repr(r) for r in b]).value_counts()
    only_a = [k for k in sa.index if sa.get(k, 0) != sb.get(k, 0)][:n]
    only_b = [k for k in sb.index if sa.get(k, 0) != sb.get(k, 0)][:n]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nspark only: {only_a}\nduckdb only: {only_b}"


def bounds(table, column: str) -> list[tuple]:
    """Smallest and largest value of a column in each of the table's Parquet files, by which filters skip files."""
    found = []
    for file in table.inputFiles():
        footer = pq.read_metadata(unquote(urlparse(file).path))
        place = footer.schema.names.index(column)
        statistics = [footer.row_group(i).column(place).statistics for i in range(footer.num_row_groups)]
        held = [s for s in statistics if s is not None and s.has_min_max]
        if held:
            found.append((min(s.min for s in held), max(s.max for s in held)))
    return sorted(found)
