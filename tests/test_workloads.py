"""Every job over the feed tables against its SQL, row for row."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from hourglass import workloads

STATED = {n.removesuffix("_SQL").lower(): sql for n, sql in vars(workloads).items() if n.endswith("_SQL") and not n.startswith("_")}
JOBS = {"hour_key": workloads.hour_key_query} | {n: getattr(workloads, n) for n in STATED if n not in ("hour_key", "index_stream")}


# One hour of every day keeps the indexes that the jobs write small.
KEPT = {
    "posts": '"timestamp" IS NULL OR "timestamp" // 3600000 % 24 = 11',
    "shard_docs": "\"date\" LIKE '%-11'",
    "search_requests": "true",
    "index_windows": "true",
    "events": "ts IS NULL OR hour(ts) = 11",
}


@pytest.fixture(scope="module")
def small_tables(tables_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, kept in KEPT.items():
        duckdb.sql(f"COPY (SELECT * FROM '{tables_dir}/{name}.parquet' WHERE {kept}) TO '{path}/{name}.parquet'")
    return path


@pytest.fixture(scope="module")
def database(small_tables):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in KEPT:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_tables}/{name}.parquet'")
    return con


def plain(value):
    """A value as both engines give it: lists as tuples, times without a zone, scores to five places."""
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return round(value, 5) if isinstance(value, float) else value


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_what_its_sql_states(spark, database, small_tables, name):
    found = JOBS[name](spark, small_tables)
    stated = database.sql(STATED[name])
    assert found.columns == stated.columns
    assert Counter(plain(tuple(r)) for r in found.collect()) == Counter(plain(r) for r in stated.fetchall())
