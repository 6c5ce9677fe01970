"""Filter options for dashboard pickers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.schema import AGENCY_CATEGORY, NEIGHBORHOOD, SERVICE_CATEGORY, TRACT

CATEGORY = "category"
ALL_CATEGORIES = "all"
CATEGORY_PICKER = "category_picker"


def explode_category_choices(mart: DataFrame) -> DataFrame:
    """Emit each row once per matching ``category`` choice: its service category and ``all``.

    All choices can then be computed in one pass. Filter on ``category`` to select a single one.
    """
    choices = F.array_distinct(F.array(F.lit(ALL_CATEGORIES), SERVICE_CATEGORY))
    return mart.withColumn(CATEGORY, F.explode(choices))


def unpivot_columns(columns: Sequence[str], name_col: str, value_col: str) -> Column:
    """Return a generator expression that emits one ``(name_col, value_col)`` row per column."""
    pairs = (
        F.struct(F.lit(column).alias(name_col), F.col(column).alias(value_col))
        for column in columns
    )
    return F.inline(F.array(*pairs))


def build_picker_values(df: DataFrame) -> DataFrame:
    """Return distinct picker and chart series values with their sort position and list cardinality.

    Values sort lexicographically with null last, except that ``all`` is first in the category picker.
    """
    dimensions = (SERVICE_CATEGORY, AGENCY_CATEGORY, NEIGHBORHOOD, TRACT)
    combinations = df.select(
        *dimensions, F.col(SERVICE_CATEGORY).alias(CATEGORY_PICKER)
    ).distinct()
    values = combinations.select(
        unpivot_columns((*dimensions, CATEGORY_PICKER), "list_name", "slice_value")
    )
    all_option = create_local_dataframe(
        df.sparkSession, [(CATEGORY_PICKER, ALL_CATEGORIES)], dict(values.dtypes)
    )
    is_all_option = (F.col("list_name") == CATEGORY_PICKER) & (
        F.col("slice_value") == ALL_CATEGORIES
    )
    list_window = Window.partitionBy("list_name")
    ordered_window = list_window.orderBy(
        is_all_option.desc(), F.asc_nulls_last("slice_value")
    )
    return (
        values.union(all_option)
        .distinct()
        .withColumn("position", F.row_number().over(ordered_window).cast("bigint"))
        .withColumn("cardinality", F.count("*").over(list_window))
    )
