"""Remove exact and near-duplicate lines across a corpus.

Each line is normalized and given a SimHash fingerprint (Charikar, 2002) of eight 32-bit blocks.
Fingerprints with a Hamming distance below eight share at least one block, so an equi-join on blocks
finds them (Manku, Jain and Das Sarma, 2007). Candidates are then verified by edit similarity, and
only the first occurrence in each connected component is kept.

In standard SimHash every word contributes to every bit, so changing one word of a short line alters
nearly every block. Here each word contributes to a subset of the blocks and leaves the rest
unaffected. Longer lines use a smaller fraction of their words per block, because more of their
words may differ.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.parsing import evaluate_once
from tractwise.llm.arrays import (
    GOLDEN_RATIO_64,
    find_run_offsets,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    mark_duplicates,
    segment_sums,
    to_struct_array,
)
from tractwise.llm.edits import is_within_edit_distance
from tractwise.llm.linking import (
    MAX_BLOCK_TEXTS,
    build_distinct_nodes,
    get_canonical_occurrences,
    pool_members,
    find_similarity_components,
)
from tractwise.llm.tables import (
    DOCUMENT_KEY,
    CheckpointStore,
    join_to_documents,
    document_key_columns,
    create_persistent_store,
    temporary,
    unused_column_name,
)
from tractwise.llm.texts import Texts, apply_text_udf
from tractwise.operators.joins import broadcast_if_few

SIMHASH_BLOCKS = 8
# Minimum total bytes for a 1/2, 1/4, 1/8, ... sample of a line's words to be used as a block's
# features. A block built from fewer bytes would collide with too many unrelated lines.
MIN_FEATURE_BYTES = (20, 30, 30, 30, 30)

# The fingerprint is stored as 64-bit integers of two blocks each.
_SIMHASH_COLUMNS = [f"simhash_{i}" for i in range(SIMHASH_BLOCKS // 2)]
_CONTENT_KEY = ["line_hash", _SIMHASH_COLUMNS[0]]
_OCCURRENCE_KEY = [*DOCUMENT_KEY, "line"]
_BLOCK_BITS = np.array([[1 << block] for block in range(SIMHASH_BLOCKS)], np.uint8)
_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching two lines. Case, punctuation and whitespace are ignored.

    The fingerprints must share a block and differ in at most ``max_distance`` of the 256 bits.
    The edit similarity, ``1 - distance / longer length``, must then be at least ``percent``.
    """

    percent: int = 80
    max_distance: int = 80
    block_texts: int = MAX_BLOCK_TEXTS


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their zero-based numbers in ``removed_lines``.

    Each duplicate group keeps the occurrence with the lowest ``doc_id`` and line number; null ids
    sort last. Lines are split on line feeds and compared in full. Lines with only whitespace and
    punctuation are always kept, so null or empty text is unchanged. Duplicate rows are treated as
    one document and get the same result. An existing ``removed_lines`` column is overwritten, and
    all other columns pass through.
    """
    temp_col = unused_column_name(docs)
    removed_lines = F.col(temp_col)["lines"]

    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    deduped_text = F.when(
        removed_lines.isNotNull(),
        evaluate_once(F.split("text", "\n"), drop_removed_lines),
    )
    output_cols = {
        "text": F.coalesce(deduped_text, "text"),
        "removed_lines": F.coalesce(removed_lines, F.array()),
    }
    return (
        join_to_documents(docs, find_repeated_lines(docs, match), temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def find_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return a checkpointed DataFrame with one row per document that has ``lines`` to remove."""
    docs = docs.select("doc_id", "text")
    line_schema = ", ".join(
        [
            "line: int",
            "line_hash: bigint",
            *(f"{name}: bigint" for name in _SIMHASH_COLUMNS),
        ]
    )
    with temporary(docs.sparkSession) as checkpoints:
        fingerprints = apply_text_udf(
            _fingerprint_lines, f"array<struct<{line_schema}>>"
        ).alias("found")
        lines = checkpoints.store(
            docs.select(*document_key_columns(), fingerprints).select(
                *DOCUMENT_KEY, F.inline("found")
            )
        )
        nodes = checkpoints.store(
            build_distinct_nodes(
                lines, _CONTENT_KEY, _OCCURRENCE_KEY, *_SIMHASH_COLUMNS[1:]
            )
        )
        members = pool_members(
            nodes.select("node", F.explode(_simhash_block_keys()).alias("bucket")),
            checkpoints,
        )
        texts = _fetch_candidate_texts(docs, nodes, members, checkpoints)
        comparer = partial(_LineComparer, match)
        components = find_similarity_components(
            members, texts, comparer, checkpoints, match.block_texts
        )

        canonical = checkpoints.store(
            get_canonical_occurrences(nodes, components, _CONTENT_KEY)
        )
        duplicates = (
            lines.join(broadcast_if_few(canonical, canonical.count()), _CONTENT_KEY)
            .filter(
                " OR ".join(f"NOT {name} <=> first.{name}" for name in _OCCURRENCE_KEY)
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        )
        return create_persistent_store(docs.sparkSession).store(duplicates)


def compute_simhashes(texts: Texts) -> np.ndarray:
    """Return a row of ``SIMHASH_BLOCKS`` 32-bit integers for each line with at least one word."""
    words = texts.words
    line_ids = offsets_to_segment_ids(texts.line_words)
    distinct_indices = np.flatnonzero(~mark_duplicates(words.hashes, line_ids))
    hashes = words.hashes[distinct_indices]
    word_lengths = (words.ends - words.starts)[distinct_indices]
    offsets = find_run_offsets(line_ids[distinct_indices])
    feature_mask = _select_block_features(
        hashes, word_lengths.astype(np.int32), offsets
    )
    feature_counts = np.add.reduceat(feature_mask, offsets[:-1], axis=1, dtype=np.int32)
    blocks = []
    for block in range(0, SIMHASH_BLOCKS, 2):
        feature_hashes = mix64(hashes + np.uint64(block))
        for half in (0, 1):
            feature_hashes.view(np.uint32)[half::2] *= feature_mask[block + half]
        bit_counts = _count_set_bits(feature_hashes, offsets).reshape(-1, 2, 32)
        majority_bits = (
            bit_counts > feature_counts[block : block + 2].T[:, :, None] // 2
        )
        blocks.append(np.packbits(majority_bits.ravel()).view(np.uint32).reshape(-1, 2))
    return np.hstack(blocks)


def _select_block_features(
    hashes: np.ndarray, word_lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that contribute to each block.

    A line's words are repeatedly halved by hash while the sample meets ``MIN_FEATURE_BYTES``.
    """
    sampled = feature_mask = np.ones((SIMHASH_BLOCKS, len(hashes)), bool)
    for level, min_bytes in enumerate(MIN_FEATURE_BYTES):
        hash_bits = (hashes >> np.uint64(SIMHASH_BLOCKS * level)).astype(np.uint8)
        sampled = sampled & (hash_bits & _BLOCK_BITS > 0)
        too_small = (
            np.add.reduceat(
                sampled * word_lengths, offsets[:-1], axis=1, dtype=np.int32
            )
            < min_bytes
        )
        feature_mask = feature_mask & (
            sampled | np.repeat(too_small, np.diff(offsets), axis=1)
        )
    return feature_mask


def _count_set_bits(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each segment.

    Each addition updates eight one-byte counters, so values are summed in chunks of at most 255 to
    avoid overflow.
    """
    chunk_starts = np.union1d(offsets[:-1], np.arange(0, len(values), 255))
    lanes = (values >> np.uint64(bit) & _LOW_BIT_OF_BYTES for bit in range(8))
    lane_sums = [np.add.reduceat(lane, chunk_starts).view(np.uint8) for lane in lanes]
    chunk_counts = np.stack(lane_sums, axis=1).reshape(-1, 64).astype(np.int32)
    segment_ids = np.searchsorted(offsets, chunk_starts, "right") - 1
    is_continuation = chunk_starts > offsets[segment_ids]
    totals = chunk_counts[~is_continuation]
    np.add.at(totals, segment_ids[is_continuation], chunk_counts[is_continuation])
    return totals


def _fingerprint_lines(column: pa.Array) -> pa.Array:
    texts = Texts.normalized(column)
    offsets, lines = texts.line_words, texts.lines
    non_empty = np.flatnonzero(np.diff(offsets))
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    positional_hashes = mix64(
        texts.words.hashes + positions.astype(np.uint64) * GOLDEN_RATIO_64
    )
    simhash_parts = np.ascontiguousarray(compute_simhashes(texts).view(np.uint64).T)
    fields = {
        "line": (non_empty - lines.bounds[lines.owners[non_empty]]).astype(np.int32),
        "line_hash": segment_sums(positional_hashes, offsets, np.uint64)[non_empty],
        **dict(zip(_SIMHASH_COLUMNS, simhash_parts)),
    }
    return to_list_array(
        to_struct_array(fields), np.searchsorted(non_empty, lines.bounds)
    )


def _simhash_block_keys() -> Column:
    """Build one join key per SimHash block, with the block index above the block's 32 bits."""
    return F.array(
        *(
            F.shiftright(_SIMHASH_COLUMNS[block // 2], 32 * (block % 2)).bitwiseAND(
                2**32 - 1
            )
            + (block << 32)
            for block in range(SIMHASH_BLOCKS)
        )
    )


def _fetch_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Fetch the ``text`` of each ``node`` that shares a block, from its first occurrence."""
    candidate_nodes = broadcast_if_few(members.select("node"), members.count())
    candidate_lines = checkpoints.store(
        nodes.join(candidate_nodes, "node", "left_semi")
        .select("first.*", "node")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("node", "line")).alias("lines"))
    )

    def extract_candidates(lines: Column) -> Column:
        return F.transform(
            "found.lines",
            lambda entry: F.struct(
                entry["node"].alias("node"), lines[entry["line"]].alias("text")
            ),
        )

    candidate_docs = join_to_documents(docs, candidate_lines, "found", "inner")
    return candidate_docs.select(
        F.inline(evaluate_once(F.split("text", "\n"), extract_candidates))
    )


class _LineComparer:
    """Filters a tile's pairs by SimHash, then checks edit distance for those not yet connected."""

    def __init__(self, match: LineMatchConfig, column: pa.Array):
        texts = Texts.normalized(column)
        self.match = match
        self.blocks = compute_simhashes(texts)
        self.lines = [
            b" ".join(line.split()).decode() for line in bytes(texts.data).split(b"\n")
        ]

    def leaders(self, start: int, pair_mask: np.ndarray) -> np.ndarray:
        blocks = self.blocks[start : start + len(pair_mask)]
        block_distances = np.bitwise_count(blocks[:, None] ^ blocks)
        candidates = pair_mask & ~block_distances.all(axis=2)
        candidates &= (
            block_distances.sum(axis=2, dtype=np.uint16) <= self.match.max_distance
        )
        roots = np.arange(len(pair_mask))
        for i in np.flatnonzero(candidates.any(axis=1)):
            for j in np.flatnonzero(candidates[i] & (roots != roots[i])):
                if roots[j] != roots[i] and self._similar(start + i, start + j):
                    roots[roots == roots[j]] = roots[i]
        return roots

    def _similar(self, i: int, j: int) -> bool:
        pair = self.lines[i], self.lines[j]
        return is_within_edit_distance(
            *pair, max(map(len, pair)) * (100 - self.match.percent) // 100
        )
