"""Build small test tables from dicts. Omitted columns default to null."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tractwise.schema import REQUEST_ID, REQUESTED_AT, UPDATED_AT, to_ddl
from tractwise.sources.snapshot import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TABLES["geocoder_responses"]["places"]: pa.list_(
        pa.struct({"lat": pa.float64(), "long": pa.float64(), "kind": pa.string()})
    ),
}

at = datetime.fromisoformat


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), to_ddl(TABLES[name]))


def add_parquet_file(folder: Path | str, name: str, rows: list[dict]) -> str:
    """Write a new Parquet file with the named table's schema and return its directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows), Path(folder, f"{uuid.uuid4().hex}.parquet")
    )
    return str(folder)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory. All other tables are written empty."""
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def request(
    number: int, requested: str | None = None, updated: str | None = None, **more
) -> dict:
    """Build a typed request row for the lake or warehouse table."""
    timestamps = {
        REQUESTED_AT: requested and at(requested),
        UPDATED_AT: updated and at(updated),
    }
    return {REQUEST_ID: number, **timestamps, "landed_at": at("2024-01-01"), **more}


def record(
    number: object, requested: str | None = None, fetched="2024-06-01", **more
) -> dict:
    """Build a raw feed record whose source fields are strings."""
    return {
        REQUEST_ID: str(number),
        REQUESTED_AT: requested,
        "fetched_at": at(fetched),
        **more,
    }


def page(page_id: int, records: list[dict] | str | None, fetched="2024-06-01") -> dict:
    """Build a feed page from a list of records or a raw response body."""
    if isinstance(records, list):
        records = json.dumps(
            [{k: v for k, v in r.items() if k != "fetched_at"} for r in records]
        )
    return {"page_id": page_id, "fetched_at": at(fetched), "body": records}


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, or of each value if there is only one column."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()
