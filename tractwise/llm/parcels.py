"""Serialize NumPy arrays into Spark rows, for counts too numerous to shuffle as individual rows.

Each message (a ``Parcel``) is a row with the ``address`` of its destination block, its ``kind``,
its ``sender`` and a compressed ``payload`` of arrays.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import batch_by_size
from tractwise.llm.texts import limit_arrow_batch_size

MESSAGE_DDL = "address bigint, sender bigint, payload binary, kind int"
_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "payload": pa.binary(),
        "kind": pa.int32(),
    }
)
_BATCH_BYTES = 1 << 20


class Parcel(NamedTuple):
    """A message of serialized arrays, stored as one row with the ``MESSAGE_DDL`` schema."""

    address: int
    sender: int
    payload: bytes
    kind: int

    @classmethod
    def of(
        cls, kind: int, address: int, arrays: Iterable[np.ndarray], sender: int = 0
    ) -> "Parcel":
        """Serialize arrays, downcasting signed integers to the smallest dtype that fits."""
        arrays = [
            _downcast_integers(array) if array.dtype.kind == "i" else array
            for array in arrays
        ]
        header = json.dumps(
            [[array.dtype.str, *array.shape] for array in arrays]
        ).encode()
        body = pa.compress(
            b"".join(array.tobytes() for array in arrays), "zstd", asbytes=True
        )
        return cls(int(address), int(sender), header + b"\n" + body, kind)

    def arrays(self) -> list[np.ndarray]:
        """Deserialize the payload, upcasting signed integers to int64."""
        header, _, body = self.payload.partition(b"\n")
        array_specs = [(np.dtype(name), shape) for name, *shape in json.loads(header)]
        sizes = [dtype.itemsize * math.prod(shape) for dtype, shape in array_specs]
        data = pa.decompress(body, sum(sizes), "zstd")
        offset = 0
        arrays = []
        for (dtype, shape), size in zip(array_specs, sizes):
            array = np.frombuffer(data, dtype, math.prod(shape), offset).reshape(shape)
            arrays.append(array.astype(np.int64 if dtype.kind == "i" else dtype))
            offset += size
        return arrays


Handler = Callable[[int, Iterator[Parcel]], Iterable]


def filter_by_kind(messages: DataFrame, *kinds: int) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(F.col("kind").isin(*kinds))


def to_record_batches(messages: Iterable[Parcel]) -> Iterator[pa.RecordBatch]:
    """Convert messages to small Arrow record batches for a task to return."""
    for chunk in batch_by_size(
        ((len(message.payload), message) for message in messages), _BATCH_BYTES
    ):
        yield pa.record_batch(list(map(list, zip(*chunk))), _ARROW_SCHEMA)


def by_address(
    handler: Handler,
    *dfs: DataFrame,
    layout: str = MESSAGE_DDL,
    divisible: bool = False
) -> DataFrame:
    """Group messages by address and stream each group to ``handler``, sorted by kind and sender.

    ``layout`` is the output schema. The handler yields messages for the default schema and Arrow
    batches for any other. If ``divisible`` is true, Spark may split a skewed address across tasks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = (Parcel(**row) for batch in batches for row in batch.to_pylist())
        results = (
            result
            for address, group in groupby(messages, attrgetter("address"))
            for result in handler(address, group)
        )
        return to_record_batches(results) if layout == MESSAGE_DDL else results

    combined = reduce(lambda acc, df: acc.unionByName(df), dfs)
    limit_arrow_batch_size(combined.sparkSession)
    partitioned = (
        combined.hint("rebalance", "address")
        if divisible
        else combined.repartition("address")
    )
    return partitioned.sortWithinPartitions("address", "kind", "sender").mapInArrow(
        process_partition, layout
    )


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    lower_bound = min(int(integers.min(initial=0)), -1 - int(integers.max(initial=0)))
    return integers.astype(np.min_scalar_type(lower_bound))
