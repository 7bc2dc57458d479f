import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gridtide.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    with_fingerprint,
)
from gridtide.llm.vantage_tree import VantageTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A b\nc",
        "a b c d",
        "a a a a a b",
        prose(1, 70_000),
    ]
    actual = collect_by_doc_id(
        with_fingerprint(
            with_conflicting_columns(documents(spark, texts), "fingerprint")
        ),
        "fingerprint",
    )
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_all_close_pairs_are_found_once_across_shards_and_batches(
    spark, settings, max_distance
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = np.random.default_rng(2)
    random_points = rng.integers(-(2**63), 2**63, 1500)
    perturbed_points = random_points ^ np.bitwise_or.reduce(
        rng.integers(0, 2, (5, 1500)) << rng.integers(0, 64, (5, 1500))
    )
    points = np.unique(
        np.concatenate(
            [
                random_points,
                perturbed_points,
                random_points[0] ^ np.arange(256),
                [0, -1, -(2**63)],
            ]
        )
    )
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    expected = points[np.argwhere(np.triu(distances <= max_distance, 1))]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*points.tolist() * 2, None]})
    )
    assert (
        sorted(map(list, find_close_pairs(fingerprints_df, max_distance).collect()))
        == expected.tolist()
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.unique(np.random.default_rng(3).integers(-(2**63), 2**63, 100_000))
    tree = VantageTree(points, leaf_size=64)
    comparison_count = sum(
        len(queries) * len(tree.leaves[leaf])
        for leaf, queries in tree.reach(points[::100], 2)
    )
    assert comparison_count / 1000 < 0.03 * len(points)


def test_groups_are_connected_components_labelled_by_min_id(spark):
    base_words = prose(4, 1500).split()
    texts = [" ".join(base_words[start:]) for start in range(0, 240, 3)] + [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        *[prose(5)] * 50,
    ]
    fingerprints, component_ids = list(map(fingerprint, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in enumerate(component_ids)
    )
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "component", "component_id")
    )
    assert collect_by_doc_id(result_df, "component_id") == component_ids


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    texts = ["a b c", "A B C", "A B C", "other words here", None, " "]
    deduped_df = drop_near_duplicates(
        documents(spark, texts, [None, 4, 4, 4, None, None])
    )
    assert Counter(
        (doc_id, (text or "").strip()) for doc_id, text in deduped_df.collect()
    ) == Counter([(4, "A B C"), (4, "other words here"), (None, "")])


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
