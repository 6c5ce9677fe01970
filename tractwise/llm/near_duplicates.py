"""Cluster near-duplicate documents using bottom-k MinHash sketches of their word shingles.

A sketch is the k smallest values of one hash function over a document's shingles (Broder, "On the
resemblance and containment of documents", 1997). Similar documents share most sketch values.

1. Documents with identical shingle sets are deduplicated into a single node.
2. An inverted index on sketch values finds overlapping sketches. Prefix filtering indexes each node
   only under its rarest values, just enough to find every sketch with sufficient overlap. This
   keeps widely quoted passages from creating long posting lists.
3. The union of two sketches gives a similarity estimate, which prunes most candidate pairs.
4. The remaining pairs are verified by exact Jaccard similarity on the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    to_struct_array,
)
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
from tractwise.llm.texts import Texts, apply_text_udf, position_multipliers
from tractwise.operators.components import union_find_roots
from tractwise.operators.joins import broadcast_if_few

_SKETCH_TYPE = (
    "n_shingles bigint, set_sum bigint, set_check bigint, sketch array<bigint>"
)
_SHINGLE_SET_KEY = ["set_sum", "set_check"]
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased; a shorter text
    forms a single shingle. The false negative rate is below ``miss_rate`` for pairs exactly at the
    threshold, and far lower for more similar pairs. Sketches never cause false positives.
    """

    percent: int = 85
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-7
    block_texts: int = MAX_BLOCK_TEXTS

    @cached_property
    def min_overlap(self) -> int:
        """Minimum overlap of a matching pair in a full union sketch, allowing for ``miss_rate``."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k))
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)), 1)


def find_near_duplicates(
    docs: DataFrame, resemblance: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts are compared in full. Null or empty texts have no shingles and never match. Null
    ids sort last. Duplicate rows get the same result, empty input returns no rows, and only the
    ``doc_id`` and ``text`` columns are read.
    """
    docs = docs.select("doc_id", "text")
    with temporary(docs.sparkSession) as checkpoints:
        sketch_col = apply_text_udf(
            partial(_compute_sketches, resemblance), _SKETCH_TYPE
        ).alias("found")
        sketches = checkpoints.store(
            docs.select(*document_key_columns(), sketch_col).select(
                *DOCUMENT_KEY, "found.*"
            )
        )
        non_empty = sketches.where("n_shingles > 0")
        nodes = checkpoints.store(
            build_distinct_nodes(
                non_empty, _SHINGLE_SET_KEY, DOCUMENT_KEY, "n_shingles", "sketch"
            )
        )
        members = pool_members(
            _prefix_filter_postings(nodes, resemblance, checkpoints), checkpoints
        )

        candidates = nodes.join(members.hint("merge"), "node", "left_semi").select(
            "first.*", "node"
        )
        texts = join_to_documents(
            docs, checkpoints.store(candidates), "found", "inner"
        ).select("found.node", "text")
        comparer = partial(_JaccardVerifier, resemblance)
        components = find_similarity_components(
            members, texts, comparer, checkpoints, resemblance.block_texts
        )

        canonical = checkpoints.store(
            get_canonical_occurrences(nodes, components, _SHINGLE_SET_KEY)
        )
        result = sketches.join(
            broadcast_if_few(canonical, canonical.count()), _SHINGLE_SET_KEY, "left"
        ).selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "first IS NULL OR (first.doc_id <=> doc_id AND first.text_hash = text_hash) AS kept",
        )
        return create_persistent_store(docs.sparkSession).store(result)


def drop_near_duplicates(
    docs: DataFrame, resemblance: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with the input columns unchanged."""
    duplicate_keys = (
        find_near_duplicates(docs, resemblance).where("NOT kept").select(*DOCUMENT_KEY)
    )
    return join_to_documents(
        docs, duplicate_keys, unused_column_name(docs), "left_anti"
    )


def _prefix_filter_postings(
    nodes: DataFrame, resemblance: JaccardConfig, checkpoints: CheckpointStore
) -> DataFrame:
    """Build the inverted index postings using prefix filtering.

    Two sketches with ``n`` values in common must share one that is not among the ``n - 1`` most
    frequent of either. Values that occur in only one sketch cannot produce a match and are dropped.
    """
    postings = nodes.select("node", F.explode("sketch").alias("bucket"))
    shared_buckets = checkpoints.store(
        postings.groupBy("bucket").count().where("count > 1")
    )
    by_frequency = (
        postings.join(
            broadcast_if_few(shared_buckets, shared_buckets.count()), "bucket"
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("shared"))
    )
    min_set_overlap = F.expr(f"(n_shingles * {resemblance.percent} + 99) div 100")
    required_overlap = F.least(min_set_overlap, F.lit(resemblance.min_overlap)).cast(
        "int"
    )
    prefix = F.slice(
        "shared.bucket",
        1,
        F.greatest(F.size("shared") - required_overlap + 1, F.lit(0)),
    )
    with_set_sizes = by_frequency.join(
        nodes.select("node", "n_shingles").hint("merge"), "node"
    )
    return checkpoints.store(
        with_set_sizes.select("node", F.explode(prefix).alias("bucket"))
    )


def _compute_shingle_sets(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the segment offsets."""
    words = Texts.lowered(column).words
    window_starts, hashes = words.windows(range(shingle_words))
    n_words = np.diff(words.bounds)
    short_texts = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    positions = np.arange(shingle_words)
    in_bounds = positions < n_words[short_texts, None]
    terms = words.hashes[
        words.bounds[short_texts, None] + positions * in_bounds
    ] * position_multipliers(positions)
    short_text_hashes = mix64((terms * in_bounds).sum(axis=1, dtype=np.uint64))
    hashes = np.insert(
        hashes,
        np.searchsorted(window_starts, words.bounds[short_texts]),
        short_text_hashes,
    )

    offsets = sizes_to_offsets(np.maximum(n_words - shingle_words + 1, n_words > 0))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = hashes[1:] != hashes[:-1]
    is_distinct[offsets[:-1][n_words > 0]] = True
    return hashes[is_distinct], sizes_to_offsets(segment_sums(is_distinct, offsets))


def _bottom_k(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``k`` values of each sorted segment, and their offsets."""
    sketch_offsets = sizes_to_offsets(np.minimum(np.diff(offsets), k))
    return (
        hashes[
            np.arange(sketch_offsets[-1])
            + (offsets - sketch_offsets)[offsets_to_segment_ids(sketch_offsets)]
        ],
        sketch_offsets,
    )


def _compute_sketches(resemblance: JaccardConfig, column: pa.Array) -> pa.Array:
    hashes, offsets = _compute_shingle_sets(column, resemblance.shingle_words)
    return to_struct_array(
        {
            "n_shingles": np.diff(offsets),
            "set_sum": segment_sums(hashes, offsets, np.uint64),
            "set_check": segment_sums(mix64(hashes), offsets, np.uint64),
            "sketch": to_list_array(
                *_bottom_k(hashes, offsets, resemblance.sketch_size)
            ),
        }
    )


class _JaccardVerifier:
    """Filters a tile's pairs by their sketches, then verifies them on the full shingle sets."""

    def __init__(self, resemblance: JaccardConfig, column: pa.Array):
        self.resemblance = resemblance
        self.hashes, self.bounds = _compute_shingle_sets(
            column, resemblance.shingle_words
        )

    def leaders(self, start: int, pair_mask: np.ndarray) -> np.ndarray:
        offsets = self.bounds[start : start + len(pair_mask) + 1]
        hashes = self.hashes[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        a, b = self._screen(hashes, offsets, pair_mask)
        if len(a):
            sizes = np.diff(offsets)
            set_ids = offsets_to_segment_ids(offsets)
            in_candidate = (np.bincount(np.append(a, b), minlength=len(sizes)) > 0)[
                set_ids
            ]
            overlaps = _pairwise_overlap_counts(
                hashes[in_candidate], set_ids[in_candidate], len(sizes)
            )[a, b]
            is_match = 100 * overlaps >= self.resemblance.percent * (
                sizes[a] + sizes[b] - overlaps
            )
            a, b = a[is_match], b[is_match]
        return union_find_roots(len(pair_mask), a, b)

    def _screen(
        self, hashes: np.ndarray, offsets: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose estimated Jaccard similarity is high enough.

        Up to the lower of their two cutoffs, two sketches contain every value of both sets. Those
        values form a sketch of the union, and the fraction shared estimates the similarity.
        """
        k = self.resemblance.sketch_size
        values, sketch_offsets = _bottom_k(hashes, offsets, k)
        overlaps = _pairwise_overlap_counts(
            values, offsets_to_segment_ids(sketch_offsets), len(pair_mask)
        )
        cutoffs = np.where(
            np.diff(offsets) > k,
            values[sketch_offsets[1:] - 1],
            np.iinfo(np.uint64).max,
        )
        n_within_cutoff = np.array(
            [
                values[start:stop].searchsorted(cutoffs, "right")
                for start, stop in pairwise(sketch_offsets)
            ]
        )
        union_sizes = n_within_cutoff + n_within_cutoff.T - overlaps
        return np.nonzero(
            pair_mask & (overlaps * k >= self.resemblance.min_overlap * union_sizes)
        )


def _pairwise_overlap_counts(
    values: np.ndarray, set_ids: np.ndarray, size: int
) -> np.ndarray:
    """Count the values shared by each pair of sets, multiplying the incidence matrix in chunks."""
    codes, _ = pd.factorize(values)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    set_ids = set_ids[shared_mask]
    n_columns = int(is_shared.sum())
    chunk_size = _MAX_MATRIX_CELLS // size
    counts = np.zeros((size, size), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((size, min(chunk_size, n_columns - start)), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
