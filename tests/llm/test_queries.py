"""Validate query results on the sample tables against reference SQL, labels and tokenizer libraries."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridtide.llm import queries
from gridtide.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from gridtide.llm.definitions import EXACT_DUPLICATES_SQL
from tests.comparison import assert_same_rows, connect
from tests.llm.test_simhash import fingerprint


@pytest.fixture
def ask(spark, sample_tables):
    """Provide a query runner that returns a function for executing SQL on the sample tables and ``result``."""

    def run_query(query):
        connection = connect(sample_tables)
        connection.register("result", query(spark, sample_tables).toArrow())
        return lambda sql: connection.sql(sql).fetchall()

    return run_query


def test_exact_duplicates_match_reference_sql(spark, sample_tables):
    expected = connect(sample_tables).sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_tables).toArrow(), expected)


def test_every_url_is_allowed_or_blocked(ask):
    run_sql = ask(queries.url_verdicts)
    assert run_sql(
        "SELECT count(*) FROM result WHERE verdict IN ('allow', 'block')"
    ) == run_sql("SELECT count(*) FROM pages")
    assert run_sql(
        "SELECT DISTINCT verdict FROM result WHERE rule IS NULL AND host LIKE '%casino%'"
    ) == [("block",)]


def test_quality_verdicts_match_labels(ask):
    run_sql = ask(queries.quality_verdicts)
    per_class_accuracy = run_sql(
        """SELECT avg((kept = l.quality)::INT) FROM result JOIN labels l USING (doc_id)
           WHERE NOT base_failed GROUP BY l.quality"""
    )
    assert min(per_class_accuracy) > (0.98,)


def test_language_predictions_are_accurate_on_held_out_documents(ask):
    run_sql = ask(queries.document_languages)
    rows = run_sql(
        "SELECT doc_id, held_out, lang = lang_pred FROM documents LEFT JOIN result USING (doc_id)"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) > 0.98


def test_held_out_toxicity_recall_and_false_positive_rate_meet_thresholds(ask):
    run_sql = ask(queries.toxicity_scores)
    positive_rate_by_label = dict(
        run_sql(
            "SELECT toxic, avg(predicted) FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY 1"
        )
    )
    assert positive_rate_by_label[0] < 0.03
    assert positive_rate_by_label[1] > 0.5


def test_page_texts_match_article_content(ask):
    run_sql = ask(queries.page_texts)
    for page, text, length in run_sql(
        "SELECT html, text, n_chars FROM pages LEFT JOIN result USING (page_id)"
    ):
        blocks = re.split(
            "<p>|<h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert (text, length) == ("\n".join(filter(None, lines)), len(text))


def test_token_digests_match_tiktoken(ask, vocabularies):
    ranks = read_ranks(queries.vocabulary_file(queries.BYTE_PAIR_RANKS, vocabularies))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sql = """SELECT text, n_tokens, ids_sha256, decoded_sha256 = sha256(text)
             FROM documents LEFT JOIN result USING (doc_id)"""
    for text, *actual in ask(queries.token_round_trips)(sql):
        ids = reference_encoding.encode_ordinary(text)
        assert actual == [
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            True,
        ]


def test_piece_checksums_match_reference_tokenizer(ask, vocabularies):
    tokenizer = Tokenizer.from_file(
        queries.vocabulary_file(queries.PACKING_TOKENIZER, vocabularies)
    )
    sql = """SELECT text, list((start, length, ids_crc32))
             FROM documents LEFT JOIN result USING (doc_id) GROUP BY doc_id, text"""
    for text, pieces in ask(queries.packed_sequences)(sql):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert sum(length for _, length, _ in pieces) == len(ids)
        assert all(
            zlib.crc32(ids[start : start + length]) == checksum
            for start, length, checksum in pieces
        )


def test_fingerprints_are_formatted_as_sixteen_hex_digits(ask):
    run_sql = ask(queries.near_duplicates)
    rows = run_sql(
        "SELECT text, fingerprint FROM documents LEFT JOIN result USING (doc_id) WHERE length(text) < 1000"
    )
    assert all(actual == f"{fingerprint(text):016x}" for text, actual in rows)
