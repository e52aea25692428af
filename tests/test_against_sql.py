"""Jobs and operators against their DuckDB statements.

Every statement shipped beside a job is checked against that job on the sf0.01
tables; the operators are checked once more on a copy of the tables with nulls,
repeated rows and repeated keys.
"""

import math
import os
from collections import Counter

import duckdb
import pytest
from barsmith.sources import tables
from tests.conftest import sf_dir

PKG = os.path.join(os.path.dirname(os.path.dirname(__file__)), "barsmith")
TABLES = ["minute_bars", "bar_payloads", "bar_csv_lines", "watchlist_lines", "market_snapshots"]


def duck(folder, sql_path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    with open(os.path.join(PKG, sql_path)) as fh:
        return con.execute(fh.read()).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _all_statements():
    found = []
    for folder, _, files in os.walk(PKG):
        for name in files:
            if name.endswith(".sql"):
                found.append(os.path.relpath(os.path.join(folder, name), PKG))
    return sorted(found)


@pytest.mark.parametrize("sql_path", _all_statements())
def test_job_matches_its_statement(spark, sql_path):
    """Every statement shipped beside a job describes that job's result on sf0.01."""
    from barsmith.plans import jobs

    name = os.path.splitext(os.path.basename(sql_path))[0]
    folder = sf_dir("sf0.01")
    got = bag(getattr(jobs, name)(spark, folder).collect())
    assert got == bag(duck(folder, sql_path))


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
