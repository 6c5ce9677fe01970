"""Find connected components of similar texts, given that every similar pair shares a bucket.

Candidate pairs are never materialized. Buckets with the same minimum node are merged into a *pool*,
so texts that share many buckets are shuffled once. Each pool is partitioned into blocks of bounded
size. A task compares one *tile* of one or two blocks and emits only a spanning forest of its edges.

1. Texts are compared within each block. A multi-block pool is partitioned twice, with different
   hash salts, so that a large cluster of near duplicates merges at a cost linear in its size.
2. In those pools, the *outsiders* (members outside the largest component so far) are compared with
   all other members.

The components are therefore identical to those from an all-pairs comparison of every bucket. The
second step costs the pool size times the number of outsiders, distributed over many tiles.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import sizes_to_offsets, find_run_offsets
from tractwise.llm.tables import CheckpointStore
from tractwise.llm.texts import CHUNK_BYTES, limit_arrow_batch_size
from tractwise.operators.components import connected_components
from tractwise.operators.joins import broadcast_if_few, lookup_join

# Target number of texts per block. Blocks hold fewer if the texts would exceed the byte limit.
MAX_BLOCK_TEXTS = 400
MAX_BLOCK_BYTES = 2 << 20

_TILE_KEY = ("pool", "row", "column")


class Comparer(Protocol):
    """Compares the texts of one array pairwise."""

    def leaders(self, start: int, pair_mask: np.ndarray) -> np.ndarray:
        """Link the similar pairs selected by the square ``pair_mask``, indexed from ``start``.

        Returns the root of each text's component, as an offset from ``start``.
        """


def build_distinct_nodes(
    occurrences: DataFrame,
    content: Sequence[str],
    location_cols: Sequence[str],
    *passthrough_cols: str
) -> DataFrame:
    """Deduplicate on ``content``, adding a ``node`` id, ``copies`` count and ``first`` location.

    Locations are ordered by ``location_cols``, with null ``doc_id`` last. Checkpoint the result
    before use, because node ids can change on recomputation.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *location_cols)
    return (
        occurrences.groupBy(*content)
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *(F.any_value(name).alias(name) for name in passthrough_cols),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def get_canonical_occurrences(
    nodes: DataFrame, components: DataFrame, content: Sequence[str]
) -> DataFrame:
    """Map each duplicated or linked ``content`` key to the ``first`` location in its component."""
    duplicates = (
        nodes.join(broadcast_if_few(components, components.count()), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(*content, "first", F.coalesce("component", "node").alias("component"))
    )
    canonical = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(duplicates.drop("first"), canonical, ["component"]).drop(
        "component"
    )


def pool_members(postings: DataFrame, work: CheckpointStore) -> DataFrame:
    """Return the distinct ``pool`` and ``node`` pairs of buckets with more than one posting.

    ``postings`` has integer ``bucket`` and ``node`` columns and is read twice.
    """
    shared_buckets = work.store(
        postings.groupBy("bucket")
        .agg(F.min("node").alias("pool"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    pooled_postings = postings.join(
        broadcast_if_few(shared_buckets, shared_buckets.count()), "bucket"
    )
    return work.store(pooled_postings.select("pool", "node").distinct())


def find_similarity_components(
    members: DataFrame,
    texts: DataFrame,
    comparer: Callable[[pa.Array], Comparer],
    work: CheckpointStore,
    block_texts: int = MAX_BLOCK_TEXTS,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, the id of one node in that component.

    ``texts`` must have the ``text`` of every ``node`` in ``members`` and may contain duplicates.
    """
    limit_arrow_batch_size(members.sparkSession)
    texts = work.store(
        texts.dropDuplicates(["node"]).withColumn("bytes", F.octet_length("text"))
    )
    # Each text takes one or more slots in a block depending on its size, capped at half a block.
    slots = F.least(
        F.ceil((F.col("bytes") + 1) / MAX_BLOCK_BYTES * block_texts),
        F.lit(block_texts / 2),
    )
    members = work.store(
        members.join(texts.hint("merge"), "node").select(
            "pool", "node", slots.alias("room")
        )
    )
    large_pools = work.store(
        members.groupBy("pool")
        .agg(F.ceil(F.sum("room") / block_texts).alias("blocks"))
        .filter("blocks > 1")
    )
    n_large_pools = large_pools.count()
    members = members.join(broadcast_if_few(large_pools, n_large_pools), "pool", "left")

    def compute_components(tiles: DataFrame) -> DataFrame:
        edges = (
            tiles.join(texts.select("node", "text").hint("merge"), "node")
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(partial(_link_tiles, comparer), "a bigint, b bigint")
        )
        return work.store(connected_components(edges))

    components = compute_components(_assign_block_tiles(members))
    if n_large_pools == 0:
        return components
    labelled = work.store(
        members.filter("blocks > 1")
        .join(components.hint("merge"), "node", "left")
        .select("pool", "node", "room", F.coalesce("component", "node").alias("label"))
    )
    merges = compute_components(_outsider_tiles(labelled, n_large_pools, block_texts))
    merge_lookup = broadcast_if_few(merges.toDF("component", "merged"), merges.count())
    relabelled = lookup_join(components, merge_lookup, ["component"]).select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return work.store(relabelled.union(merges).distinct())


def _hash_to_block(n_blocks: Column, cut: int) -> Column:
    return F.pmod(F.xxhash64("node", "pool", F.lit(cut)), n_blocks)


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block. ``column`` distinguishes a large pool's two partitionings."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.slice(
        F.array(_hash_to_block(n_blocks, 0), _hash_to_block(n_blocks, 1)),
        1,
        F.least(n_blocks, F.lit(2)),
    )
    return members.select(
        "pool",
        F.posexplode(block_ids).alias("column", "row"),
        "node",
        F.col("node").alias("label"),
        F.col("node").alias("side"),
    )


def _outsider_tiles(labelled: DataFrame, n_pools: int, block_texts: int) -> DataFrame:
    """Pair each block outside the largest component with every block of its pool, itself included."""
    pool_stats = (
        labelled.groupBy("pool", "label")
        .agg(F.sum("room").alias("room"))
        .groupBy("pool")
        .agg(
            F.max(F.struct("room", "label")).alias("largest"),
            F.sum("room").alias("total"),
        )
        .select(
            "pool",
            F.col("largest.label").alias("main"),
            F.ceil((F.col("total") - F.col("largest.room")) / block_texts).alias(
                "outer"
            ),
            F.ceil(F.col("largest.room") / block_texts).alias("inner"),
        )
        .filter(F.col("outer") > 0)
    )
    n_outer, n_inner, own_block, other_block = map(
        F.col, ("outer", "inner", "own", "other")
    )
    is_outsider = F.col("label") != F.col("main")
    max_other_block = F.when(is_outsider, n_outer + n_inner).otherwise(n_outer) - 1
    return (
        labelled.join(broadcast_if_few(pool_stats, n_pools), "pool")
        .withColumn(
            "own",
            F.when(is_outsider, _hash_to_block(n_outer, 2)).otherwise(
                n_outer + _hash_to_block(n_inner, 2)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), max_other_block)))
        .select(
            "pool",
            F.least(own_block, other_block).alias("row"),
            F.greatest(own_block, other_block).alias("column"),
            "node",
            "label",
            F.when(own_block == other_block, F.col("node"))
            .otherwise(own_block)
            .alias("side"),
        )
    )


def _link_tiles(
    comparer: Callable[[pa.Array], Comparer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between labels, comparing a tile's rows that differ in both label and side."""
    for batch, tile_offsets in _rebatch_by_tile(batches):
        batch_comparer = comparer(batch["text"])
        labels = batch["label"].to_numpy()
        sides = batch["side"].to_numpy()
        roots = labels.copy()
        for start, stop in pairwise(tile_offsets):
            tile_labels = labels[start:stop]
            tile_sides = sides[start:stop]
            pair_mask = (tile_labels[:, None] != tile_labels) & (
                tile_sides[:, None] < tile_sides
            )
            roots[start:stop] = tile_labels[batch_comparer.leaders(start, pair_mask)]
        is_linked = labels != roots
        yield pa.record_batch({"a": labels[is_linked], "b": roots[is_linked]})


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Split sorted rows on tile boundaries, yielding small batches with their tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[key].to_numpy()) != 0 for key in _TILE_KEY]
        )
        tile_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        byte_offsets = sizes_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
            tile_starts[:-1]
        ]
        for start, stop in pairwise(find_run_offsets(byte_offsets // CHUNK_BYTES)):
            offsets = tile_starts[start : stop + 1]
            yield rows[offsets[0] : offsets[-1]], (offsets - offsets[0]).tolist()
        remainder = rows[tile_starts[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]
