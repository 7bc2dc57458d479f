"""Tests for quality filtering. All low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtide.llm.quality import (
    BAD,
    GOOD,
    RULES,
    assess_quality,
    fit_label_model,
    keep_good_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("without_python")

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(str(hash((len(text), i)) % 10**6) for i in range(100)),
)


def counted(text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n x\n\n \nx\r\nx",
        prose(1, 49),
        prose(1, 50),
        prose(2, 150_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "c\n", "<|"], k=size))
        for size in range(0, 200, 7)
    ]
    texts += ["same " * repeats + prose(3, 30) for repeats in (30, 31)]
    result_df = assess_quality(
        with_conflicting_columns(documents(spark, texts), "n_words", "votes", "kept")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_doc_id(result_df, *metric_columns) == list(map(counted, texts))
    assert (
        collect_by_doc_id(result_df, "votes", "kept")[:3]
        == [([0] * len(RULES), False)] * 3
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    good_accuracies = (0.99, 0.92, 0.97, 0.99, 0.95, 0.98)
    bad_accuracies = (0.55, 0.5, 0.25, 0.45, 0.55, 0.4)
    rng = random.Random(2)

    def sample_votes(is_good: bool) -> list[int]:
        label, accuracies = (
            (GOOD, good_accuracies) if is_good else (BAD, bad_accuracies)
        )
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    pattern_counts = Counter(
        tuple(sample_votes(rng.random() < 0.7)) for _ in range(100_000)
    )
    patterns_df = documents(
        spark,
        [",".join(map(str, pattern)) for pattern in pattern_counts],
        pattern_counts.values(),
    )
    repeated_votes = F.array_repeat(
        F.split("text", ",").cast("array<int>"), F.col("doc_id").cast("int")
    )
    model = fit_label_model(
        patterns_df.select(F.explode(repeated_votes).alias("votes")),
        len(good_accuracies),
    )
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.02
    )


@pytest.mark.parametrize(
    "flood",
    ["", prose(7), TEXT_CORRUPTIONS[1](prose(7))],
    ids=["none", "clean", "junk"],
)
def test_rejects_low_quality_and_tolerates_one_bad_vote_despite_many_duplicates(
    spark, flood
):
    unpunctuated = prose(500).replace(".", "")
    clean_texts = [unpunctuated, *map(prose, range(200))]
    corrupted_texts = [
        corrupt(prose(seed)) for corrupt in TEXT_CORRUPTIONS for seed in range(8)
    ]
    actual = collect_by_doc_id(
        assess_quality(documents(spark, clean_texts + corrupted_texts + [flood] * 120)),
        "kept",
        "votes",
    )
    assert [is_kept for is_kept, _ in actual[:-120]] == [True] * len(clean_texts) + [
        False
    ] * len(corrupted_texts)
    assert BAD in actual[0][1]


def test_homogeneous_corpus_is_entirely_kept_or_dropped(spark):
    clean_df = documents(spark, list(map(prose, range(50))), [None, 1] * 25)
    assert (
        keep_good_quality(with_conflicting_columns(clean_df, "kept", "quality"))
        .filter("kept = 'mine'")
        .count()
        == 50
    )
    assert (
        keep_good_quality(
            documents(spark, [TEXT_CORRUPTIONS[2](prose(seed)) for seed in range(50)])
        ).count()
        == 0
    )
    assert assess_quality(documents(spark, [])).collect() == []
