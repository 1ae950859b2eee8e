"""Every reference SQL file, run by DuckDB, against the Spark job of the same name."""

import datetime
import decimal

import duckdb
import pytest

from mailframe import jobs
from mailframe.operators.sql import reference_sql

SQL = reference_sql()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = data_dir / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return str(folder), con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want = _rows(con.execute(SQL[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == want
