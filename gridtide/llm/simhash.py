"""SimHash near-duplicate detection, using an exact Hamming distance search in sharded vantage-point trees."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridtide.llm.batches import map_column, broadcast_object
from gridtide.llm.documents import keep_selected_documents, text_or_empty
from gridtide.llm.vantage_tree import VantageTree
from gridtide.operators.components import with_component
from gridtide.operators.skew import join_salted
from gridtide.sinks.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

SHARD_SIZE = 1 << 18
MIN_SHARDS, MAX_SHARDS = 16, 1 << 16
# Fingerprints sampled per shard to choose shard boundaries (16 MB at most). Boundaries never affect the pairs found.
SAMPLE_PER_SHARD = 32
LEAF_SIZE = 128
QUERIES_PER_SEARCH = 1 << 14


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the text's shingle hashes.

    Only A-Z are lowercased. Text shorter than a shingle is treated as one shingle, and text without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint_fn = partial(_fingerprints, shingle_words=shingle_words)
    text_bytes = text_or_empty().cast("binary")
    return docs.withColumn(
        "fingerprint", map_column(docs.sparkSession, fingerprint_fn, text_bytes, "long")
    )


def _build_shard_tree(fingerprints_df: DataFrame, shard_size: int) -> VantageTree:
    """Build the top-level tree from a bounded sample. Each leaf defines a shard."""
    count = max(fingerprints_df.count(), 1)
    sample_size = SAMPLE_PER_SHARD * min(
        max(count // shard_size, MIN_SHARDS), MAX_SHARDS
    )
    sample = (
        fingerprints_df.sample(min(1.0, sample_size / count), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    return VantageTree(np.unique(sample["fingerprint"].to_numpy()), SAMPLE_PER_SHARD)


def _assign_to_shards(
    shard_tree: VantageTree, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Assign each point to its primary shard and replicate it to higher-numbered shards within its search radius.

    Replicas are flagged as ``visiting``. Lower-numbered shards are skipped because any neighbour in one of them is
    itself replicated to this point's shard.
    """
    primary_shard = np.empty(len(points), np.int64)
    for shard, indices in shard_tree.reach(points, 0):
        primary_shard[indices] = shard
    shard_ids, indices = zip(*shard_tree.reach(points, max_distance))
    shard = np.repeat(shard_ids, list(map(len, indices)))
    idx = np.concatenate(indices)
    assignments = pa.record_batch(
        {
            "shard": shard,
            "visiting": shard != primary_shard[idx],
            "fingerprint": points[idx],
        }
    )
    return assignments.filter(shard >= primary_shard[idx])


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Split sorted batches into chunks with the same ``(shard, visiting)`` key."""
    for batch in filter(len, batches):
        shard, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = np.flatnonzero(np.diff(2 * shard + is_replica)) + 1
        for start, chunk in zip([0, *boundaries], np.split(points, boundaries)):
            yield (shard[start], is_replica[start]), chunk


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's primary points in a tree, then query it in batches with those points and the replicas."""
    tree_shard, tree = None, None
    for (shard, is_replica), chunks in itertools.groupby(
        _iter_shard_groups(batches), key=lambda chunk: chunk[0]
    ):
        query_batches = (points for _, points in chunks)
        if not is_replica:
            primary_points = np.concatenate(list(query_batches))
            tree_shard = shard
            tree = VantageTree(primary_points, LEAF_SIZE)
            query_batches = np.array_split(
                primary_points, len(primary_points) // QUERIES_PER_SEARCH + 1
            )
        for queries in query_batches if shard == tree_shard else ():
            for query, point in tree.matches(queries, max_distance):
                if (is_new := is_replica | (query < point)).any():
                    yield pa.record_batch(
                        {"a": np.minimum(query, point), "b": np.maximum(query, point)}
                    ).filter(is_new)


def _find_close_pairs(
    distinct_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    if not 0 <= max_distance <= 64:
        raise ValueError(f"fingerprints differ in 0 to 64 bits, not {max_distance}")
    shard_tree = _build_shard_tree(distinct_df, shard_size)
    tree_bc = broadcast_object(distinct_df.sparkSession, shard_tree)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assign_to_shards(tree_bc.value, batch[0].to_numpy(), max_distance)
            for batch in filter(len, batches)
        )

    return (
        distinct_df.mapInArrow(
            assign_batches, "shard long, visiting boolean, fingerprint long"
        )
        .repartition(len(shard_tree.leaves), "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            partial(_search_shards, max_distance=max_distance), "a long, b long"
        )
    )


def find_close_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all unique pairs ``a`` < ``b`` of ``fingerprint`` values within Hamming distance ``max_distance``.

    Each task holds the tree for one shard of about ``shard_size`` fingerprints. Null fingerprints are ignored.
    """
    return _find_close_pairs(
        materialize(df.select("fingerprint").dropna().distinct()),
        max_distance,
        shard_size,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. They are deduplicated before the search, so
    exact copies, including duplicate rows, add no pairs. Null, empty and blank texts share the fingerprint 0, and
    long texts are not truncated. ``component_id`` is null only if every id in the component is null.
    """
    hashed_df = materialize(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_close_pairs(
        distinct_df.select("fingerprint"), max_distance, shard_size
    )
    vertices = materialize(with_component(distinct_df, "fingerprint", edges))
    min_ids = vertices.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = join_salted(
        vertices, min_ids, "component", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return join_salted(hashed_df, lookup, "fingerprint", spread_by="doc_id").select(
        *hashed_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component from :func:`find_near_duplicates`."""

    def select_representatives(df: DataFrame) -> DataFrame:
        return find_near_duplicates(df, shingle_words, max_distance).filter(
            F.col("doc_id") == F.col("component_id")
        )

    return keep_selected_documents(docs, select_representatives)
