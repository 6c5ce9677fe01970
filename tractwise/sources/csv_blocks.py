"""Split large CSV files into records in parallel, allowing for line breaks in quoted values.

A task cannot tell whether its file block starts inside a quoted value, so it tracks both initial
quote states. A per-block aggregate then resolves each block's actual state and record offset.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tractwise.workspace import materialize

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_BLOCK_KEY = ["file_name", "block"]
# Whether a text segment ends inside quotes, given that it starts outside or inside them.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def read_records(
    spark: SparkSession, prefix: str, size_threshold_bytes: int
) -> DataFrame:
    """Read ``file_name``, ``record_no`` and ``record`` from ``.csv`` files above a size threshold.

    The header is record 0. Blank lines between records are skipped.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    lines_df = materialize(
        _propagate_quote_state(
            _lines(spark, prefix, size_threshold_bytes), block_window
        )
    )
    in_quotes = F.when(F.col("starts_quoted"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    end_flag = _is_record_end(in_quotes).cast("int")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))[
        "value"
    ]
    return (
        lines_df.join(_compute_block_offsets(lines_df), _BLOCK_KEY)
        .withColumn(
            "record_no",
            F.col("earlier_records") + F.sum(end_flag).over(block_window) - end_flag,
        )
        .filter(in_quotes | _is_record_end(in_quotes))
        .groupBy("file_name", "record_no")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "record"
            )
        )
    )


def _lines(spark: SparkSession, prefix: str, size_threshold_bytes: int) -> DataFrame:
    text_df = spark.read.text(
        prefix, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return text_df.filter(F.col("_metadata.file_size") > size_threshold_bytes).select(
        F.expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
        F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("from_outside"),
        F.concat(F.lit('"'), "value")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .alias("from_inside"),
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``_QUOTE_STATE_COLUMNS`` cumulative from the first segment in the window.

    Each segment preserves the quote state, toggles it, or resets it to a fixed value. The current
    state is therefore the last reset value, inverted once for each toggle since that reset.
    """
    from_outside, from_inside = map(F.col, _QUOTE_STATE_COLUMNS)
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    states = (
        F.coalesce(last_reset, F.lit(initial_state)) != flipped
        for initial_state in (False, True)
    )
    return (
        segments_df.withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumns(dict(zip(_QUOTE_STATE_COLUMNS, states)))
        .drop("flipped")
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial state (``starts_quoted``) and offset (``earlier_records``)."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        *(F.max_by(name, "line_no").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(
            F.count_if(_is_record_end(F.col(name))).alias(f"records_{name}")
            for name in _QUOTE_STATE_COLUMNS
        ),
    )
    record_count = F.expr(
        "if(starts_quoted, records_from_inside, records_from_outside)"
    )
    return (
        _propagate_quote_state(blocks_df, file_window)
        .withColumn("starts_quoted", F.lag("from_outside", 1, False).over(file_window))
        .withColumn(
            "earlier_records", F.sum(record_count).over(file_window) - record_count
        )
        .select(*_BLOCK_KEY, "starts_quoted", "earlier_records")
    )


def _is_record_end(in_quotes: Column) -> Column:
    return ~in_quotes & ~F.col("value").isin("", "\r")
