import pytest

import corpus_pipeline
from gridtide.sinks.scratch import materialize
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("vocabularies")

CLEAN_DOC_COUNT = 60


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a synthetic corpus of clean documents followed by two for each filtering stage to drop."""
    languages = list(SYLLABLES) * (CLEAN_DOC_COUNT // len(SYLLABLES))
    clean_texts = [
        prose(seed, 200, language) for seed, language in enumerate(languages)
    ]
    clean_texts[3] = prose(3, 20_000)
    rejected_texts = [
        None,
        "404 ...",
        prose(1, 20),
        clean_texts[0].replace(" ", " | "),
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
    ]
    rejected_texts += [clean_texts[6].lower(), clean_texts[3] + " Theend."]
    return documents(
        spark,
        clean_texts + rejected_texts,
        lang=[None, *languages[1:], *[None] * len(rejected_texts)],
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus):
    docs = with_conflicting_columns(
        corpus, "score", "kept", "key", "votes", "digest", "fingerprint", "_other_0"
    )
    columns = docs.columns
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == columns
        rows = docs.drop("text", "lang").collect()
        assert sorted(row.doc_id for row in rows) == [
            *range(CLEAN_DOC_COUNT),
            *range(CLEAN_DOC_COUNT + 2 * stage_number, CLEAN_DOC_COUNT + 8),
        ]
        assert {value for row in rows for value in row[1:]} == {"mine"}


def test_packs_each_clean_document_once_and_skips_completed_stages_on_restart(
    spark, corpus, tmp_path, monkeypatch
):
    null_id_df = documents(spark, [prose(99)], [None], lang=[None])
    corpus.union(corpus).union(null_id_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    *completed_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in completed_stages), packing_stage],
    )
    first_pieces_df = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).filter("start = 0")
    assert [row.doc_id for row in first_pieces_df.orderBy("doc_id").collect()] == [
        None,
        *range(CLEAN_DOC_COUNT),
    ]


def test_empty_table_produces_empty_output(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
