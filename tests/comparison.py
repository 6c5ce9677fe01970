"""Compare Spark results against DuckDB reference results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from tractwise.plans.statements import complete
from tractwise.sources.snapshot import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB. It may reference the tables and the shared relations."""
    return (
        connect_duckdb(data_dir).sql(complete(statement)).to_arrow_table().to_pandas()
    )


def diff_tables(actual: pa.Table, expected: pa.Table) -> list:
    """Return the first schema or row mismatches. Row order is ignored; duplicates are not."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return [pair for pair in zip(*schemas) if pair[0] != pair[1]] or schemas
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    row_diffs = [
        (a, b) for a, b in row_pairs if a != b and not all(map(_values_equal, a, b))
    ]
    count_diff = (
        [(actual.num_rows, expected.num_rows)]
        if actual.num_rows != expected.num_rows
        else []
    )
    return count_diff + row_diffs[:3]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other
