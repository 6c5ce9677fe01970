"""A merge-on-read Parquet table with one row per key, where upserts write only the changed rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.operators.joins import lookup_join
from tractwise.schema import to_ddl
from tractwise.sources import files, lake

_BASE, _DELTA = "base", "delta"
_KEYS_PREFIX = ".keys-"


@dataclass(frozen=True)
class MergedTable:
    """A table stored as numbered batches: a full *base* snapshot and a *delta* per later merge.

    Reads take each key's row from the latest batch that contains it. Only committed batches are
    visible, so an interrupted merge has no effect. :meth:`compact` writes a new base, after which
    earlier batches are no longer read and can safely expire.
    """

    spark: SparkSession
    folder: str
    types: Mapping[str, str]
    keys: Sequence[str]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "MergedTable | None":
        """Load the table stored in a folder, or return ``None`` if no rows have been merged."""
        key_specs = files.list_name_suffixes(spark, folder, _KEYS_PREFIX)
        batches = _list_active_batches(spark, folder)
        if not (key_specs and batches):
            return None
        types = dict(spark.read.parquet(lake.get_batch_path(folder, batches[0])).dtypes)
        return cls(spark, folder, types, key_specs[0].split(","))

    def is_empty(self) -> bool:
        """Return whether no rows have been merged yet."""
        return not _list_active_batches(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the keys are pushed down to every batch scan."""
        if not (batches := _list_active_batches(self.spark, self.folder)):
            return create_local_dataframe(self.spark, [], self.types)
        base_df = self._scan(batches[:1]).drop(lake.BATCH_COLUMN)
        delta_batches = batches[1:]
        if not delta_batches:
            return base_df
        values = F.struct(*(name for name in self.types if name not in self.keys))
        latest_values = F.max_by(values, lake.BATCH_COLUMN).alias("row")
        latest_df = self._scan(delta_batches).groupBy(*self.keys).agg(latest_values)
        unchanged_df = lookup_join(
            base_df,
            self._scan(delta_batches).select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df.select(*self.keys, "row.*"))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the changes, which must have one row per key.

        The operation is idempotent.
        """
        files.touch(self.spark, f"{self.folder}/{_KEYS_PREFIX}{','.join(self.keys)}")
        self._append(changes_df, _BASE if self.is_empty() else _DELTA)

    def compact(self) -> None:
        """Compact the base and its deltas into a new base, so reads become a plain scan again."""
        if len(_list_active_batches(self.spark, self.folder)) > 1:
            self._append(self.read().repartitionByRange(*self.keys), _BASE)

    def _append(self, df: DataFrame, batch_type: str) -> None:
        existing_batches = files.list_name_suffixes(
            self.spark, self.folder, f"{lake.BATCH_COLUMN}="
        )
        batch_no = (
            int(existing_batches[-1].partition("-")[0]) + 1 if existing_batches else 0
        )
        # Sort files by key so that lookups can skip most Parquet pages.
        sorted_df = df.select(*self.types).sortWithinPartitions(*self.keys)
        lake.write_batch(sorted_df, self.folder, f"{batch_no:012d}-{batch_type}")

    def _scan(self, batches: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.types, lake.BATCH_COLUMN: "string"})
        )
        batch_paths = (lake.get_batch_path(self.folder, name) for name in batches)
        return reader.option("basePath", self.folder).parquet(*batch_paths)


def _list_active_batches(spark: SparkSession, folder: str) -> list[str]:
    """List the latest committed base and the deltas after it, in order."""
    names = lake.list_committed_batches(spark, folder)
    base_indices = [index for index, name in enumerate(names) if name.endswith(_BASE)]
    return names[base_indices[-1] :] if base_indices else []
