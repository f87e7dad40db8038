"""Queries against their DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import tables_dir
from flatloom import jobs
from flatloom.plans import captures_reports
from tests_support import norm

ORACLES = {
    "late_capture_report": captures_reports.LATE_CAPTURE_REPORT_SQL,
    "quarantine_bad_bodies": captures_reports.QUARANTINE_BAD_BODIES_SQL,
    "capture_volume_daily": captures_reports.CAPTURE_VOLUME_DAILY_SQL,
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("captures", "seat_selections", "seat_types"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(folder)}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def comparable(row):
    out = []
    for v in row:
        v = norm(v)
        if isinstance(v, float):
            v = round(v, 9)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_its_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, tables_dir(folder))
    cols, want = duck(folder, ORACLES[name])
    got = [comparable(r) for r in df.select(*cols).collect()]
    assert sorted(got, key=str) == sorted((comparable(r) for r in want), key=str)
