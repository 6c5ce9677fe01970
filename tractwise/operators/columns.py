"""Schema and column utilities for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.schema import BUSINESS_TYPES, to_ddl


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str] = BUSINESS_TYPES
) -> DataFrame:
    """Select and cast the ``schema`` columns, in order. Missing columns and NaNs become null."""
    existing_columns = set(df.columns)

    def cast_expr(name: str, dtype: str) -> str:
        expr = (
            f"CAST(`{name}` AS {dtype})"
            if name in existing_columns
            else f"CAST(NULL AS {dtype})"
        )
        return (
            f"nanvl({expr}, NULL) AS `{name}`"
            if dtype == "double"
            else f"{expr} AS `{name}`"
        )

    return df.selectExpr(*(cast_expr(name, dtype) for name, dtype in schema.items()))


def drop_columns_like(df: DataFrame, substring: str) -> DataFrame:
    """Drop every column whose name contains ``substring``."""
    return df.drop(*(name for name in df.columns if substring in name))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def partition_filter(column: str, df: DataFrame) -> Column:
    """Build a predicate matching the partition column's values in ``df``, including null.

    The values and their range are inlined as literals so scans can prune partitions and row groups.
    """
    distinct_values = [row[0] for row in df.select(column).distinct().collect()]
    values = sorted(v for v in distinct_values if v is not None)
    col = F.col(column)
    predicate = F.lit(False)
    if values:
        predicate = (
            col.isNotNull() & col.between(values[0], values[-1]) & col.isin(values)
        )
    return col.isNull() | predicate if None in distinct_values else predicate


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small, possibly empty DataFrame that can be read without running a Spark task."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    )
    return spark.createDataFrame(table, to_ddl(schema))
