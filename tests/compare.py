"""Comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ["regions", "code_pages", "daily_counts", "daily_export", "population_raw", "deaths_observed_raw", "deaths_history"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(left: list[tuple], right: list[tuple], rel: float = 1e-6) -> bool:
    """Whether rows left over after rounding pair up within a relative tolerance
    (rounding can split two nearly equal values across a digit boundary)."""
    if len(left) != len(right):
        return False

    def key(r):
        return tuple("" if isinstance(v, float) else str(v) for v in r)

    for x, y in zip(sorted(left, key=key), sorted(right, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-15):
                    return False
            elif u != v:
                return False
    return True


def compare(df: DataFrame, source_dir: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """(equal, message): multiset equality of rows after rounding floats to
    ``digits`` significant digits."""
    cols, ref = duckdb_rows(source_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a, b = normalized(got, digits), normalized(ref, digits)
    if a == b or _close(list((a - b).elements()), list((b - a).elements())):
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, f"spark {len(got)} rows, sql {len(ref)} rows; only spark {only_spark}; only sql {only_sql}"
