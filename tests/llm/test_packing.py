import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridtide.llm.hilbert import hilbert_keys
from gridtide.llm.packing import assemble_sequences, pack_documents
from gridtide.llm.queries import PACKING_TOKENIZER, vocabulary_file
from gridtide.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file(vocabularies):
    return vocabulary_file(PACKING_TOKENIZER, vocabularies)


def collect_in_stream_order(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(
    vocabularies, monkeypatch, name, by_word
):
    monkeypatch.setattr("gridtide.llm.word_encoder.CACHE_BYTES", 10_000)
    encoder = WordEncoder(vocabulary_file(name, vocabularies))
    assert encoder.discards_white_space == by_word
    for seed in range(5):
        texts = [*EDGE_CASE_TEXTS[1:], prose(seed), prose(seed - 1)]
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_packs_each_token_once_into_contiguous_fixed_length_sequences(
    spark, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        *(prose(seed, seed) for seed in range(60)),
        *[prose(2, 9)] * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "row", "position", "ids", "range", "offset"
    )
    packed_df = pack_documents(docs, tokenizer_file, end_id=1, sequence_length=64)
    pieces = collect_in_stream_order(packed_df)
    tokens_by_doc = defaultdict(list)
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 64)
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(decode_token_ids(piece)),
        )
        assert 0 < piece.length <= 64 - piece.offset
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece)
        position += piece.length
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert (
        sort_keys := [(piece.curve_key, piece.doc_id) for piece in pieces]
    ) == sorted(sort_keys)

    sequences = (
        assemble_sequences(packed_df, pad_id=7, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token for piece in pieces for token in decode_token_ids(piece)]
    assert [
        token for sequence in sequences for token in decode_token_ids(sequence)
    ] == token_stream + [7] * (-position % 64)


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, tokenizer_file, settings
):
    languages = list(SYLLABLES) * 40
    docs = documents(
        spark, [prose(seed, 400, language) for seed, language in enumerate(languages)]
    )
    pieces = collect_in_stream_order(pack_documents(docs, tokenizer_file, end_id=1))
    ordered_languages = [
        languages[piece.doc_id] for piece in pieces if piece.start == 0
    ]
    assert (
        sum(
            previous != current
            for previous, current in itertools.pairwise(ordered_languages)
        )
        < 20
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        collect_in_stream_order(
            pack_documents(docs.repartition(2), tokenizer_file, end_id=1)
        )
        == pieces
    )


def test_packs_every_row_with_duplicate_or_null_ids(spark, tokenizer_file):
    pieces = collect_in_stream_order(
        pack_documents(
            documents(spark, ["a", "a", "a"], [3, 3, None]), tokenizer_file, end_id=1
        )
    )
    assert [(piece.doc_id, piece.offset, piece.length) for piece in pieces] == [
        (None, 0, 2),
        (3, 2, 2),
        (3, 4, 2),
    ]
    assert (
        pack_documents(documents(spark, []), tokenizer_file, end_id=1).collect() == []
    )
