"""Read and write CSV exports: UTF-8, comma-delimited, with a header and doubled-quote escaping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from tractwise.schema import BUSINESS_COLUMNS, to_ddl
from tractwise.sources.csv_blocks import read_records
from tractwise.sources.files import read_text_files
from tractwise.sources.lake import format_batch_name, get_current_run_time

# Files up to this size are read by a single task. Larger files are split, at the cost of shuffles.
MAX_UNSPLIT_FILE_BYTES = 64 << 20

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A field is an optional quoted part followed by any text up to a comma or the end of the line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, one file per task. Nulls and empty strings are written alike."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT, emptyValue=""
    ).csv(folder)


def write_csv_batch(
    df: DataFrame, prefix: str, run_time: datetime | None = None
) -> str:
    """Write CSV to a folder under ``prefix`` named after the run time, and return its path."""
    folder = f"{prefix}/{format_batch_name(run_time or get_current_run_time())}"
    write_csv(df, folder)
    return folder


def read_csv(
    spark: SparkSession, location: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with the same header, inferring the schema if ``types`` is omitted.

    Inference treats codes such as ``010100`` as numbers and drops their leading zeros. Timestamps
    are read without a time zone.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    if types is None:
        inferred_types = reader.csv(location, inferSchema=True).dtypes
        types = {
            name: "timestamp_ntz" if dtype == "timestamp" else dtype
            for name, dtype in inferred_types
        }
    return reader.csv(location, schema=to_ddl(types))


@dataclass(frozen=True)
class CsvExports:
    """Parser for CSV files with differing headers, supplied as ``file_name`` and ``content``.

    Spark's built-in reader applies one header to all files by position. This class parses each file
    with its own header. A record is *malformed* if its field count differs from the header's. Files
    too large to fit in a single value are supplied as ``records`` instead and yield the same rows.
    """

    files: DataFrame
    records: DataFrame | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        prefix: str,
        max_unsplit_bytes: int = MAX_UNSPLIT_FILE_BYTES,
    ) -> "CsvExports":
        """Recursively load the CSV exports under a prefix, regardless of file size."""
        is_small = F.col("_metadata.file_size") <= max_unsplit_bytes
        small_files_df = read_text_files(spark, prefix, ".csv").filter(is_small)
        return cls(small_files_df, read_records(spark, prefix, max_unsplit_bytes))

    def entries(self, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
        """Return ``file_name``, ``record_no`` and ``columns`` (as strings) for each record.

        Empty values become null. Malformed records also have a ``reason`` and the raw ``record``.
        """
        column_positions = F.transform(
            F.lit(list(columns)), lambda name: F.array_position("header", name)
        )
        records_df = self._lines(places=column_positions).filter("record_no > 0")
        value_exprs = (
            f"nullif(get(fields, CAST(places[{index}] AS int) - 1), '') AS `{name}`"
            for index, name in enumerate(columns)
        )
        reason = "format_string('%d fields under %d names', size(fields), size(header))"
        reject_exprs = (
            "if(is_whole, NULL, record) AS record",
            f"if(is_whole, NULL, {reason}) AS reason",
        )
        return records_df.selectExpr(
            "file_name", "record_no", *value_exprs, *reject_exprs
        )

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values across all files."""
        lines_df = self._lines()
        is_header = F.col("record_no") == 0
        cells_df = lines_df.filter("is_whole").select(
            is_header.alias("is_header"),
            F.inline(F.arrays_zip("header", "fields")).alias("column_name", "field"),
        )
        value = F.when(
            ~F.col("is_header") & ~F.col("field").isin("", "NaN"), F.col("field")
        )
        inferred_type = (
            F.when(F.bool_and(value.rlike(INTEGER_PATTERN)), "bigint")
            .when(F.count_if(~value.rlike(DECIMAL_PATTERN)) == 0, "double")
            .otherwise("string")
        )
        return cells_df.groupBy("column_name").agg(
            F.count_if("is_header").alias("files"),
            F.count(value).alias("filled_values"),
            inferred_type.alias("inferred_type"),
            (F.count_if(value.rlike(r"\A0[0-9]+\z")) > 0).alias("leading_zeros"),
        )

    def _lines(self, **per_file_columns: Column) -> DataFrame:
        """Return one row per record, split into ``fields``. The header is record 0."""
        numbered_records = F.posexplode_outer("lines").alias("record_no", "record")
        lines_df = (
            self._headers()
            .withColumns(per_file_columns)
            .select("*", numbered_records)
            .drop("lines")
        )
        fields = _fields(F.col("record"))
        if self.records is not None:
            raw_headers_df = self.records.filter("record_no = 0")
            headers_df = raw_headers_df.select(
                "file_name", fields.alias("header")
            ).withColumns(per_file_columns)
            lines_df = lines_df.unionByName(self.records.join(headers_df, "file_name"))
        # Use a generator (explode) so the split is evaluated once, not again for each filter on it.
        split_df = lines_df.withColumn("fields", F.explode(F.array(fields)))
        return split_df.withColumn(
            "is_whole", F.array_size("fields") == F.array_size("header")
        )

    def _headers(self) -> DataFrame:
        """Return one row per file, with its non-blank ``lines`` and parsed ``header``."""
        content = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
        lines = F.array_remove(
            F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0), ""
        )
        return (
            self.files.filter(F.col("file_name").endswith(".csv"))
            .select("file_name", lines.alias("lines"))
            .withColumn("header", _fields(F.get("lines", 0)))
        )


def select_valid_records(entries_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the data columns of well-formed records."""
    return entries_df.filter("reason IS NULL").drop("record_no", "record", "reason")


def select_malformed_records(entries_df: DataFrame) -> DataFrame:
    """Return raw malformed records with their file name, record number and ``reason``."""
    return entries_df.filter("reason IS NOT NULL").select(
        "file_name", "record_no", "record", "reason"
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, unquote)
