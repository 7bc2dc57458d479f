"""Weakly supervised quality filtering: labelling rules vote or abstain, and their accuracies are fitted to the corpus.

Uses the Dawid-Skene (1979) label model. Each document is either good or bad, each rule has a separate accuracy for
each class, and abstentions carry no information.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.documents import filter_rows, text_or_empty, with_fields
from gridtide.llm.text_measures import text_measures
from gridtide.sinks.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabellingRule(NamedTuple):
    """A threshold rule on a SQL expression over the text measures.

    Votes good at or below ``good_up_to``, bad at or above ``bad_from``, and abstains otherwise.
    """

    name: str
    expression: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        value = F.expr(self.expression)
        return (
            F.when(value <= self.good_up_to, GOOD)
            .when(value >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabellingRule("symbols", "try_divide(n_symbols, n_words)", 0.03, 0.1),
    LabellingRule("letterless_words", "try_divide(n_letterless, n_words)", 0.1, 0.2),
    LabellingRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.1, 0.22),
    LabellingRule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.35),
    LabellingRule("digits", "try_divide(n_digits, word_chars)", 0.05, 0.25),
    LabellingRule("exclamations", "try_divide(n_exclamations, n_words)", 0.03, 0.25),
    LabellingRule(
        "odd_word_length", "abs(try_divide(word_chars, n_words) - 5.5)", 1.5, 2.5
    ),
    LabellingRule(
        "unfinished_lines", "1 - try_divide(n_closed_lines, n_lines)", 0.1, 0.8
    ),
    LabellingRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.4),
    LabellingRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.15, 0.4),
)

# Fitting collects one count per vote pattern to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12


class Prior(NamedTuple):
    """The prior value of a probability, with lower and upper bounds on its estimate."""

    start: float
    low: float
    high: float

    def update(
        self, successes: float, trials: float, prior_trials: float = 20.0
    ) -> float:
        return min(
            max(
                (successes + prior_trials * self.start) / (trials + prior_trials),
                self.low,
            ),
            self.high,
        )


# A rule rarely flags good text but misses most kinds of low-quality text. The bounds preserve the meaning of the two
# classes when a corpus is all good, all bad, or dominated by duplicates of one text. They also prevent any single rule
# from vetoing a document.
GOOD_SHARE_PRIOR = Prior(0.8, 0.5, 0.99)
ACCURACY_ON_GOOD_PRIOR = Prior(0.99, 0.9, 0.998)
ACCURACY_ON_BAD_PRIOR = Prior(0.35, 0.15, 0.6)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds_terms = (
            F.when(votes[rule_idx] == GOOD, weight[GOOD])
            .when(votes[rule_idx] == BAD, weight[BAD])
            .otherwise(0.0)
            for rule_idx, weight in enumerate(self.vote_weights())
        )
        return 1 / (1 + F.exp(-sum(log_odds_terms, F.lit(self.prior_log_odds))))

    def improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        """Return the model after one expectation-maximisation step, given the document count per vote pattern."""
        weights = self.vote_weights()
        votes_on_good, votes_on_bad = (
            [dict.fromkeys(weight, 0.0) for weight in weights] for _ in range(2)
        )
        total_good = 0.0
        for votes, doc_count in pattern_counts.items():
            log_odds = self.prior_log_odds + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            expected_good = doc_count / (1 + math.exp(-log_odds))
            total_good += expected_good
            for rule_idx, vote in enumerate(votes):
                votes_on_good[rule_idx][vote] += expected_good
                votes_on_bad[rule_idx][vote] += doc_count - expected_good
        return LabelModel(
            GOOD_SHARE_PRIOR.update(total_good, sum(pattern_counts.values())),
            tuple(
                ACCURACY_ON_GOOD_PRIOR.update(counts[GOOD], counts[GOOD] + counts[BAD])
                for counts in votes_on_good
            ),
            tuple(
                ACCURACY_ON_BAD_PRIOR.update(counts[BAD], counts[GOOD] + counts[BAD])
                for counts in votes_on_bad
            ),
        )


def with_votes(docs: DataFrame, rules: Sequence[LabellingRule] = RULES) -> DataFrame:
    """Add the text measures and a ``votes`` array in rule order: 1 for good, -1 for bad and 0 for abstain."""
    measures_df = with_fields(docs, text_measures(text_or_empty()))
    return measures_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def fit_label_model(
    votes_df: DataFrame, rule_count: int, max_iter: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies without labels, using only the row count of each ``votes`` pattern."""
    if not 0 < rule_count <= MAX_RULES:
        raise ValueError(
            f"the label model takes 1 to {MAX_RULES} rules, not {rule_count}"
        )
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = LabelModel(
        GOOD_SHARE_PRIOR.start,
        (ACCURACY_ON_GOOD_PRIOR.start,) * rule_count,
        (ACCURACY_ON_BAD_PRIOR.start,) * rule_count,
    )
    for _ in range(max_iter):
        prev_model = model
        model = model.improved(pattern_counts)
        if (
            math.dist(
                prev_model.on_good + prev_model.on_bad, model.on_good + model.on_bad
            )
            < tolerance
        ):
            break
    return model


def with_quality_verdict(
    votes_df: DataFrame,
    model: LabelModel,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the posterior ``quality``, ``base_failed`` and ``kept`` to the result of :func:`with_votes`.

    A document fails the base check if it has fewer than ``min_words`` words or over ``max_repeat_percent`` repetition.
    Otherwise it is kept if its quality is at least ``min_quality``, even if a rule votes bad.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def _fit_and_classify(
    votes_df: DataFrame, rules: Sequence[LabellingRule], min_quality: float
) -> DataFrame:
    materialized_df = materialize(votes_df)
    return with_quality_verdict(
        materialized_df, fit_label_model(materialized_df, len(rules)), min_quality
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[LabellingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Fit a label model to all rows and return each row's ``doc_id``, text measures, votes and verdict.

    For null or empty text, all rules abstain and the base check fails. Each text is measured once, without
    truncation. Duplicate rows are each scored and counted in the fit. Ids may be null.
    """
    return _fit_and_classify(
        with_votes(docs.select("doc_id", "text"), rules).drop("text"),
        rules,
        min_quality,
    )


def keep_good_quality(
    docs: DataFrame, rules: Sequence[LabellingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`. Rows are materialized with their votes to avoid a join."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return _fit_and_classify(with_votes(df, rules), rules, min_quality).filter(
            "kept"
        )

    return filter_rows(docs, ["text"], filter_by_quality)
