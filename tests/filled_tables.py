"""A copy of a table folder with every missing count filled with 0.

Strict NULL rules make one missing daily count void a whole week and its
redistribution groups, so on the given tables most surveillance rates are
NULL and the reports built on them are empty.  Tests use this copy to run
the same jobs on complete data as well.
"""

from __future__ import annotations

import duckdb

FILLED_COUNTS = (
    "SELECT * REPLACE (coalesce(num_cases, 0) AS num_cases, coalesce(num_hosp, 0) AS num_hosp, "
    "coalesce(num_icu, 0) AS num_icu, coalesce(num_deaths, 0) AS num_deaths) FROM src"
)
COPIES = {
    "daily_counts": FILLED_COUNTS,
    "daily_export": FILLED_COUNTS,
    "deaths_observed_raw": "SELECT * REPLACE (CASE WHEN total = '' THEN '0' ELSE total END AS total) FROM src",
    "deaths_history": "SELECT * REPLACE (coalesce(deaths, 0) AS deaths) FROM src",
    "population_raw": "SELECT * FROM src",
    "regions": "SELECT * FROM src",
    "code_pages": "SELECT * FROM src",
}


def write_filled_copy(source_dir: str, target_dir: str) -> str:
    con = duckdb.connect()
    for name, sql in COPIES.items():
        con.execute(f"CREATE OR REPLACE VIEW src AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
        con.execute(f"COPY ({sql}) TO '{target_dir}/{name}.parquet' (FORMAT parquet)")
    con.close()
    return target_dir
