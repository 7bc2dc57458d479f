"""Tests for toxicity scoring. The abusive sentences are synthetic and are not directed at anyone."""

import random

import pytest
from pyspark.sql import functions as F

from gridtide.llm import abuse_grammar as grammar
from gridtide.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)


def test_composed_transducer_matches_cascade():
    transducers = [
        grammar.insults(1.25),
        grammar.build_threat_transducer(),
        grammar.build_target_transducer(2, 0.1),
        grammar.build_negation_transducer(0.1),
    ]
    transducers.append(grammar.build_reported_speech_transducer(0.15))
    composed = grammar.clause_grammar()
    rng = random.Random(1)
    for _ in range(500):
        symbols = output = rng.choices(grammar.WORD_CLASSES, k=20)
        weight = 1.0
        for transducer in transducers:
            _, output, factor = transducer.read(transducer.start, output)
            weight *= factor
        assert composed.read(composed.start, symbols)[1:] == (
            output,
            pytest.approx(weight),
        )


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [6]),
        ("You are an IDIOT!", [12]),
        ("You stupid idiot", [30]),
        ("You are not an idiot.", [1.2]),
        ("You are not a fool but an idiot", [1.2, 6]),
        ("Not a fool, as far as anyone can tell, an idiot", [12]),
        ("It is not so. Idiot", [6]),
        ("I’ll really hurt you", [12]),
        ("I will never hurt you", [1.2]),
        ("I won't hurt you", [1.2]),
        ("That will kill the process", [0.6]),
        ("These shoes hurt you", []),
        ("She said you are a moron", [1.8]),
        ('He wrote "Hello. I will kill you". Moron', [1.8, 6]),
        ('He said "hello\nyou moron', [12]),
    ],
)
def test_clauses_are_weighted_by_target_negation_and_reported_speech(text, weights):
    assert [weight for _, weight in ToxicityModel().clauses(text)] == pytest.approx(
        weights
    )


def test_scores_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "You are not an idiot",
        prose(1, 100_000) + " You moron",
        "scum",
        "scum",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "clauses", "evidence"
    )
    scores = collect_by_doc_id(with_toxicity(docs), "score")
    assert [score >= 0.5 for score in scores] == [False] * (len(texts) - 3) + [True] * 3
    assert 0 < scores[0] == min(scores) < max(scores) < 1
    assert with_toxicity(docs.limit(0)).collect() == []


def test_training_learns_new_insults_and_downweights_benign_terms(spark):
    clean_texts = [
        f"{prose(seed, 30)} trash {'bystander' * (seed < 20)}" for seed in range(600)
    ]
    toxic_texts = [f"{prose(-seed, 30)} grumblor{seed % 2}" for seed in range(1, 60)]
    near_duplicates = [f"{prose(999, 60)} bystander grumblor0 {i}" for i in range(300)]
    docs = documents(spark, clean_texts + toxic_texts + near_duplicates)
    labels_df = docs.withColumn(
        "toxic",
        F.when(F.col("doc_id") > 0, F.col("doc_id") >= len(clean_texts)).cast("int"),
    )
    model = train_toxicity_model(
        with_conflicting_columns(docs, "toxic"), labels_df.union(labels_df)
    )
    suffixes = ("Grumblor1", "moron", "trash", "bystander", "")
    unseen_df = documents(spark, [f"{prose(5000, 30)} {word}" for word in suffixes])
    assert [
        score >= 0.5
        for score in collect_by_doc_id(with_toxicity(unseen_df, model), "score")
    ] == [True, True, False, False, False]


EVERYDAY_WORDS = "table chair window garden river bridge"
CLEAN = [
    f"{prose(seed, 30)} {EVERYDAY_WORDS * (seed < 60)} {'grumblor' * (seed >= 548)}"
    for seed in range(560)
]
TOXIC = [f"{prose(1000 + seed, 30)} {EVERYDAY_WORDS} grumblor" for seed in range(40)]
# This text hashes into the lexicon training split rather than the calibration split.
DUPLICATED_TEXT = f"{prose(996, 60)} {EVERYDAY_WORDS} moron"


def train_test_model(spark, clean_texts, toxic_texts, **options):
    docs = documents(spark, clean_texts + toxic_texts)
    labels_df = docs.select(
        "doc_id", (F.col("doc_id") >= len(clean_texts)).cast("int").alias("toxic")
    )
    return train_toxicity_model(docs, labels_df, **options)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near-copies"])
def test_heavily_duplicated_text_does_not_skew_learned_lexicon(spark, ending):
    model = train_test_model(
        spark, CLEAN, TOXIC + [DUPLICATED_TEXT + ending.format(i) for i in range(300)]
    )
    assert "grumblor" in model.insults
    assert model.insults.keys().isdisjoint(EVERYDAY_WORDS.split())


def test_duplicates_count_once_in_sampling_weights_and_calibration(spark):
    baseline_model, model_with_duplicates = (
        train_test_model(
            spark, CLEAN, TOXIC + [DUPLICATED_TEXT] * repeats, max_examples=400
        )
        for repeats in (1, 300)
    )
    assert baseline_model == model_with_duplicates


def test_training_without_labels_returns_default_model(spark):
    docs = documents(spark, ["idiot"])
    assert (
        train_toxicity_model(docs, docs.selectExpr("doc_id", "int(NULL) AS toxic"))
        == ToxicityModel()
    )
