"""Helpers for comparing results as row multisets, against each other or against DuckDB."""

from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count the occurrences of each row. For a DataFrame, optionally select ``columns`` first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def values(df: DataFrame, column: str = "line") -> list:
    """Collect one column as a sorted list."""
    return sorted(value for (value,) in df.select(column).collect())


def file_mtimes(root: Path | str) -> dict[str, int]:
    """Map each data file under ``root`` to its modification time, for detecting changes."""
    files = (
        path
        for path in Path(root).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_equals_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``result`` matches the DuckDB query's schema and rows, comparing doubles with a tolerance."""
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    exact_exprs = ", ".join(
        f'"{name}" IS NULL' if name in double_columns else f'"{name}"'
        for name in result.columns
    )
    with connect_duckdb(data_dir) as conn:
        conn.from_arrow(result.toArrow()).to_table("actual")
        conn.sql(sql).to_table("expected")
        assert conn.table("actual").description == conn.table("expected").description

        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = conn.sql(
                f"SELECT {exact_exprs} FROM {left} EXCEPT ALL SELECT {exact_exprs} FROM {right} LIMIT 3"
            )
            assert (
                not extra_rows.fetchall()
            ), f"only among the {left} rows:\n{extra_rows}"
        for name in double_columns:
            sides = (
                conn.table(side).order(exact_exprs).select(name).df()
                for side in ("actual", "expected")
            )
            np.testing.assert_allclose(*sides, rtol=1e-9, atol=1e-12, err_msg=name)
