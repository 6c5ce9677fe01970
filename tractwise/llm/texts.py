"""Vectorized tokenization and hashing of Arrow text batches, avoiding per-word Python objects."""

import string
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
)

# Process texts in chunks that fit in the CPU cache. A longer text is never split across chunks.
CHUNK_BYTES = 1 << 19
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_SPACE, _NEWLINE = ord(" "), ord("\n")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_LOWER = bytes(range(256)).lower()
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Byte values per character class. "wide" holds the UTF-8 lead bytes of non-ASCII characters.
CHARACTER_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "prose_mark": b".,;:'\"()-?",
    "wide": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "other_mark": bytes(range(0x80)),
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, members in enumerate(CHARACTER_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)


class Spans:
    """Ordered byte ranges within a text batch, such as its words or lines."""

    def __init__(self, texts: "Texts", starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self._eight_bytes = texts.eight_bytes

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents, read in 8-byte blocks."""
        sizes = self.ends - self.starts
        sums = (
            self._read(self.starts, sizes) + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(sizes > 8)
        tail_bounds = sizes_to_offsets((sizes[long_spans] - 1) >> 3)
        span_ids = offsets_to_segment_ids(tail_bounds)
        offsets = 8 * (np.arange(1, len(span_ids) + 1) - tail_bounds[span_ids])
        tail_blocks = self._read(
            self.starts[long_spans][span_ids] + offsets,
            sizes[long_spans][span_ids] - offsets,
        )
        sums[long_spans] += np.add.reduceat(
            mix64(tail_blocks + mix64(offsets)), tail_bounds[:-1]
        )
        return mix64(sums)

    def windows(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash sliding windows of the spans at ``offsets``, skipping windows that cross texts.

        Returns the index of each window's first span, and the window hashes.
        """
        max_offset = max(offsets)
        count = max(len(self.starts) - max_offset, 0)
        sums = np.zeros(count, np.uint64)
        for offset, multiplier in zip(offsets, position_multipliers(np.array(offsets))):
            sums += self.hashes[offset : offset + count] * multiplier
        window_starts = np.flatnonzero(
            self.owners[:count] == self.owners[max_offset : max_offset + count]
        )
        return window_starts, mix64(sums[window_starts])

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


class Texts:
    """Newline-terminated texts in one contiguous UTF-8 buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        size = self.bounds[-1]
        self._bytes = bytearray(terminated.buffers()[2][:size]) + bytes(8)
        if translation:
            self._bytes = self._bytes.translate(translation)
        self.data = np.frombuffer(self._bytes, np.uint8)[:size]
        self.eight_bytes = np.ndarray(size + 1, "<u8", self._bytes, strides=(1,))

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Texts":
        """Build a batch with only the ASCII letters lowercased."""
        return cls(texts, _ASCII_LOWER)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Texts":
        """Build a batch with Unicode lowercasing applied and punctuation replaced by spaces."""
        batch = cls(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
        lead_positions = np.flatnonzero(batch.data >= 0xC2)
        first, second, third = (
            batch.data[lead_positions + offset] for offset in range(3)
        )
        # Latin-1 symbols take two bytes; general punctuation and ideographic stops take three.
        is_two_byte = first == 0xC2
        is_three_byte = (second == 0x80) & (
            (first == 0xE2) | (first == 0xE3) & (third <= 0x83)
        )
        for offset, mask in enumerate(
            (is_two_byte | is_three_byte, is_two_byte | is_three_byte, is_three_byte)
        ):
            batch.data[lead_positions[mask] + offset] = _SPACE
        return batch

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def words(self) -> Spans:
        """The word spans, delimited by ASCII whitespace."""
        in_word = (self.data != _SPACE) & (self.data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return Spans(self, edges[0::2].copy(), edges[1::2].copy())

    @cached_property
    def lines(self) -> Spans:
        """The line spans, delimited by newlines. Every text has at least one line."""
        ends = np.flatnonzero(self.data == _NEWLINE)
        return Spans(self, np.concatenate([[0], ends + 1])[:-1], ends)

    @cached_property
    def line_bytes(self) -> np.ndarray:
        """The byte offsets that delimit each line, including its trailing newline."""
        return np.append(self.lines.starts, len(self.data))

    @cached_property
    def line_words(self) -> np.ndarray:
        """The offsets into ``words`` that delimit each line."""
        return np.searchsorted(self.words.starts, self.line_bytes)

    def count_characters(self, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Count the bytes in each of the ``CHARACTER_CLASSES`` between consecutive offsets."""
        num_classes = len(CHARACTER_CLASSES)
        num_segments = len(offsets) - 1
        bin_ids = np.repeat(np.arange(num_segments) * num_classes, np.diff(offsets))
        bin_ids += np.frombuffer(self._bytes.translate(_BYTE_TO_CLASS), np.uint8)[
            : len(bin_ids)
        ]
        counts = np.bincount(bin_ids, minlength=num_segments * num_classes).reshape(
            num_segments, num_classes
        )
        return dict(zip(CHARACTER_CLASSES, np.ascontiguousarray(counts.T)))


def position_multipliers(offsets: np.ndarray) -> np.ndarray:
    """Return the odd hash multiplier for each offset within a window."""
    return mix64(offsets) | np.uint64(1)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch at text boundaries into chunks of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_offsets = find_run_offsets(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
    return (slice(start, stop) for start, stop in pairwise(chunk_offsets.tolist()))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[chunk]) for chunk in pieces(texts)])

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its result.
    text_udf = F.arrow_udf(apply, result_type).asNondeterministic()
    return text_udf(F.make_valid_utf8("text"))
