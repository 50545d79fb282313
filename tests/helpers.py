"""Helpers for tests: build line tables and compare results as sorted row lists."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def lines_df(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


class Near(float):
    """A float that equals others up to one part in a million: sums differ in their last bits by the order of their terms."""

    __hash__ = None

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-6, abs_tol=1e-9)


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else Near(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _ordered(rows) -> list[tuple]:
    """Rows in an order in which floats decide last."""
    found = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(found, key=lambda row: (repr([v for v in row if not isinstance(v, float)]), [float(v) for v in row if isinstance(v, float)]))


def rows_of(df: DataFrame) -> list[tuple]:
    return _ordered(df.collect())


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view under its name, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return _ordered(con.execute(sql).fetchall())
