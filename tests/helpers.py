"""Helpers shared by the test suites: DuckDB statements and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from postlens.sources.tables import TABLES


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("n", None)
    return ("v", v)


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, expected_rows, columns=None):
    if columns is not None:
        assert spark_df.columns == columns
    got = normalize(spark_df.collect())
    want = normalize(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"


def post(id, text=None, user_id=1, screen_name="u", rt=None, lang="en", created_at=None,
         ingested_at=None, source="search", protected=False, location=None, followers=None):
    """A post row in the archive schema; ``rt`` is (id, text, user_id, screen_name, location, followers)."""
    created_at = created_at or dt.datetime(2031, 3, 10, tzinfo=dt.timezone.utc)
    ingested_at = ingested_at or created_at
    status = None
    if rt is not None:
        rid, rtext, ruid, rname, rloc, rfol = (list(rt) + [None] * 6)[:6]
        status = (rid, rtext, (ruid, rname, rloc, rfol))
    return (id, created_at, text, lang, (user_id, screen_name, location, followers, protected),
            status, source, ingested_at)


def make_posts(spark, rows):
    from postlens.sources.tables import POST_SCHEMA
    return spark.createDataFrame(rows, POST_SCHEMA)
