"""Each job with a SQL statement of its result is compared with DuckDB."""

from __future__ import annotations

import pytest

from dayport.plans import  mirror, runs

from conftest import duck_rows, rows_of

RUN_DATE = "2024-04-11"


def test_mirror_matches_sql_on_smallest_tables(spark, tables_small):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW bookings AS SELECT * FROM read_parquet('{tables_small}/bookings.parquet')")
    got = rows_of(mirror.booking_mirror_upsert(spark, tables_small))
    assert got == duck_rows(con, mirror.BOOKING_MIRROR_UPSERT_SQL)


@pytest.fixture(scope="session")
def odd_duck(odd_tables):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(odd_tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd_tables}/{f}')")
    return con
