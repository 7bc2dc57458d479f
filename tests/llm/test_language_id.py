import numpy as np
import pytest

from gridtide.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from gridtide.llm.language_id import (
    count_ngrams,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)

LANGUAGES = ["aa"] * 150 + ["bb"] * 20 + ["cc"] * 10


@pytest.fixture(scope="module")
def training_texts():
    return [prose(seed, 60, language) for seed, language in enumerate(LANGUAGES)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    docs = documents(
        spark,
        [*training_texts, None, "123", prose(1)],
        lang=[*LANGUAGES, "dd", "dd", None],
    )
    return train_language_model(
        with_conflicting_columns(docs, "buckets", "values", "order"), max_examples=60
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    languages = list(SYLLABLES) * 20
    texts = [
        prose(1000 + seed, 12, language) for seed, language in enumerate(languages)
    ]
    texts += [prose(1, 2000, "aa") + prose(1, 80_000, "bb"), prose(2, 30, "cc").upper()]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=["aa"] * len(texts)), "score", "lang_pred"
    )
    predicted, scores = zip(
        *collect_by_doc_id(with_language(docs, model), "lang_pred", "score")
    )
    assert list(predicted) == [*languages, "bb", "cc"]
    assert 0.5 < min(scores) <= max(scores) <= 1


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(
        spark, [None, "", " \n", "12 ½ 😀 _ ́", prose(1), prose(1), prose(2, 50, "bb")]
    )
    assert (
        collect_by_doc_id(with_language(docs, model), "lang_pred", "score")[:4]
        == [("und", 0.0)] * 4
    )
    assert (
        collect_by_doc_id(
            filter_by_language(with_conflicting_columns(docs, "score"), model), "score"
        )
        == ["mine"] * 3
    )
    assert collect_by_doc_id(
        filter_by_language(docs, model, languages=["bb"]), "doc_id"
    ) == [6]


def test_idf_uses_all_rows_not_just_training_sample(model, training_texts):
    doc_freqs = np.bincount(
        np.concatenate([count_ngrams(text)[0] for text in training_texts]),
        minlength=len(model.idf),
    )
    assert model.languages == ("aa", "bb", "cc")
    np.testing.assert_allclose(
        model.idf, 1 + np.log((1 + len(training_texts)) / (1 + doc_freqs)), rtol=1e-6
    )


def test_duplicates_do_not_reduce_per_language_sample_size(spark, training_texts):
    sampled_labels = []

    class RecordingFtrl(Ftrl):
        def fit(self, examples, *shape):
            sampled_labels.append([example.label for example in examples])
            return super().fit(examples, *shape)

    for duplicate_count in (0, 90):
        docs = documents(
            spark,
            training_texts + training_texts[-1:] * duplicate_count,
            lang=LANGUAGES + ["cc"] * duplicate_count,
        )
        trained_model = train_language_model(
            docs, max_examples=60, optimizer=RecordingFtrl()
        )
        assert trained_model.idf.max() == pytest.approx(
            1 + np.log(1 + len(training_texts) + duplicate_count)
        )
    assert sampled_labels[0] == sampled_labels[1]
    assert sampled_labels[1].count(trained_model.languages.index("cc")) >= 5


def test_model_without_labels_predicts_undetermined_and_drops_only_letterless_texts(
    spark,
):
    docs = documents(spark, ["words", "123"], lang=[None, None])
    empty_model = train_language_model(docs)
    assert (
        collect_by_doc_id(with_language(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_by_doc_id(filter_by_language(docs, empty_model), "text") == ["words"]


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(1)
    examples = [
        Example(np.array([i % 2, rng.integers(2, 500)]), np.ones(2, np.float32), i % 2)
        for i in range(300)
    ]
    dense_weights, sparse_weights = (
        Ftrl(l1=l1).fit(examples, 500, 2) for l1 in (0.0, 1.0)
    )
    assert np.count_nonzero(dense_weights[2:]) > 300
    assert np.count_nonzero(sparse_weights[2:]) == 0
    assert sparse_weights[:2].argmax(axis=1).tolist() == [0, 1]


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 6, (4000, 3))
    examples = [
        Example(np.arange(3), row, rng.choice(3, p=softmax(row / 3))) for row in logits
    ]
    assert fit_temperature(np.eye(3), examples) == pytest.approx(3, rel=0.08)
