"""Partition the bigrams of a corpus across a square 2D grid.

The vocabulary is hash-partitioned into slices. A bigram's row is the slice of its *context* (the
preceding word), and its column is the slice of its *word*. This limits skew, because even the most
frequent word's bigrams are spread over a whole row and column, and each cell needs statistics from
only two vocabulary slices.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import find_run_offsets, batch_by_size
from tractwise.llm.parcels import MESSAGE_DDL, Parcel, to_record_batches
from tractwise.llm.texts import Texts, limit_arrow_batch_size, pieces

# Sentinel hash that marks the end of a text, or its start when used as a context.
BOUNDARY_TOKEN = np.uint64(0)
CONTEXT, WORD = SIDES = range(2)
TEXT_BYTES_PER_CELL = 6 << 20
MAX_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Grid:
    """A ``size`` by ``size`` grid. Cell addresses start at 0; slice addresses are negative."""

    size: int

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> "Grid":
        """Create a grid sized to the corpus, targeting about a million bigrams per cell."""
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(max(math.ceil(math.sqrt(text_bytes / TEXT_BYTES_PER_CELL)), 3))

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slice index of each word hash. The index is non-decreasing in the hash."""
        return ((hashes >> np.uint64(32)).astype(np.int64) * self.size) >> 32

    def slice_address(self, cell: int, side: int) -> int:
        """Return the address of a cell's context slice or word slice, depending on ``side``."""
        return -2 * (divmod(cell, self.size)[side] + 1) + side

    @staticmethod
    def side_of(slice_address: int) -> int:
        """Return the side of a slice: ``CONTEXT`` or ``WORD``."""
        return slice_address % 2

    def deal(self, docs: DataFrame, kind: int, rows: range | None = None) -> DataFrame:
        """Partition bigrams into messages addressed to the cells in the given grid ``rows``.

        ``docs`` must have a ``text`` column and an integer ``key`` column. Each message holds
        arrays of contexts, words, keys and counts. Identical bigrams with the same key are
        pre-aggregated map-side, before the shuffle.
        """
        limit_arrow_batch_size(docs.sparkSession)
        rows = range(self.size) if rows is None else rows

        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sized_chunks = (
                (len(chunk[0]), chunk) for chunk in self._bigrams(batches, rows)
            )
            for chunks in batch_by_size(sized_chunks, MAX_TOKENS_PER_BATCH):
                yield from to_record_batches(
                    self._parcels(kind, *map(np.concatenate, zip(*chunks)))
                )

        return docs.select("key", "text").mapInArrow(emit_messages, MESSAGE_DDL)

    def _bigrams(
        self, batches: Iterator[pa.RecordBatch], rows: range
    ) -> Iterator[tuple]:
        for batch in batches:
            for chunk_slice in pieces(batch["text"]):
                words = Texts.lowered(batch["text"][chunk_slice]).words
                tokens = np.insert(words.hashes, words.bounds[1:], BOUNDARY_TOKEN)
                contexts = np.roll(tokens, 1)
                keys = np.repeat(
                    batch["key"][chunk_slice].to_numpy(), np.diff(words.bounds) + 1
                )
                grid_row = self.slice_of(contexts)
                selected = np.flatnonzero(
                    (grid_row >= rows.start) & (grid_row < rows.stop)
                )
                yield contexts[selected], tokens[selected], keys[selected]

    def _parcels(self, kind: int, *columns: np.ndarray) -> Iterator[Parcel]:
        codes, uniques_by_column = zip(
            *(pd.factorize(column, sort=True) for column in columns)
        )
        shape = [max(len(uniques), 1) for uniques in uniques_by_column]
        encoded_triples = np.sort(np.ravel_multi_index(codes, shape))
        run_offsets = find_run_offsets(encoded_triples)
        codes, counts = np.unravel_index(
            encoded_triples[run_offsets[:-1]], shape
        ), np.diff(run_offsets)
        # The triples are already sorted by grid row, so a stable sort by column groups them by cell.
        grid_row, grid_column = (
            self.slice_of(uniques_by_column[side])[codes[side]] for side in SIDES
        )
        order = np.argsort(
            grid_column.astype(np.min_scalar_type(self.size)), kind="stable"
        )
        cells = (grid_row * self.size + grid_column)[order]
        for start, stop in pairwise(find_run_offsets(cells)):
            indices = order[start:stop]
            arrays = [
                uniques[code[indices]]
                for uniques, code in zip(uniques_by_column, codes)
            ]
            yield Parcel.of(kind, cells[start], [*arrays, counts[indices]])
