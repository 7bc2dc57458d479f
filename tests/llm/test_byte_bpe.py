import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from gridtide.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    SegmentTrees,
    read_ranks,
    with_decoded_bytes,
    with_token_ids,
)
from gridtide.llm.queries import BYTE_PAIR_RANKS, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec(vocabularies):
    return BytePairCodec(read_ranks(vocabulary_file(BYTE_PAIR_RANKS, vocabularies)))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def test_segment_trees_return_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(1)
    ranks = rng.integers(0, 4, (5, 16))
    rows = np.arange(5)
    trees = SegmentTrees(ranks)
    for _ in range(100):
        positions = rng.integers(0, 16, 5)
        ranks[rows, positions] = rng.integers(0, 6, 5)
        trees.update(rows, positions, ranks[rows, positions])
        assert np.array_equal(
            trees.minimum(rows), (ranks.min(axis=1), ranks.argmin(axis=1))
        )


def test_rank_ties_merge_leftmost_first_and_whole_tokens_skip_merging():
    small_codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"aab": 257, b"xyz": 258}
    )
    ids = small_codec.encode(pa.array(["aaa", "aaaab", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[256, 97], [256, 257], [258], list(b"xyzx")]


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text("ab 's\n1é"), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "one", prose(1, 100_000, "cc"), "ab" * 3000, " " * 5000]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    result_df = with_decoded_bytes(with_token_ids(docs, codec), codec)
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode(), "mine")
        for text in texts
    ]
    assert collect_by_doc_id(result_df, "token_ids", "decoded", "`a.b c`") == expected
    assert (
        with_decoded_bytes(with_token_ids(docs.limit(0), codec), codec).collect() == []
    )


def test_unknown_ids_decode_to_null(codec):
    ids = pa.array([[0], None, [0, 10**6], [-1], [None], []], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [b"!", None, None, None, None, b""]
    assert codec.decode(ids[4:]).to_pylist() == [None, b""]
