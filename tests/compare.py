"""Compare results with DuckDB output or expected rows, ignoring row order and float rounding."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run `query` in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect `result` as tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect `df` as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `query`."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(str(value))
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [
        repr(round(v, 7) + 0.0) if isinstance(v, float) else str(v is None) for v in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
