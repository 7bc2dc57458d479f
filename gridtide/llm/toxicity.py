"""Score toxicity by summing the weights of the clauses matched by a finite-state grammar.

Labelled documents are used to extend the lexicon with insults in any language and to calibrate the sum into a
probability.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.abuse_grammar import CLAUSE_ENDS, Transducer, clause_grammar
from gridtide.llm.batches import map_column
from gridtide.llm.documents import text_or_empty, with_fields
from gridtide.sinks.scratch import materialize

# English words for each of the grammar's token classes.
CLASS_WORDS = {
    "harm": "kill murder hurt stab shoot strangle punch beat burn destroy",
    "intent": "will i'll we'll won't gonna going shall should must",
    "target": "you you're your yours yourself u he he's him she she's her they they're them",
    "negation": "not never nobody isn't aren't wasn't weren't ain't don't doesn't didn't wouldn't",
    "report": "said says wrote writes claimed claims shouted called quoted reported alleged",
    "quote": '" “ ” « »',
    "stop": ". ! ? ; but",
}
# Seed lexicon of common English insults, which applies even without labels.
KNOWN_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag stupid trash vermin worthless"
).split()

# Weight of a known insult or a threat, in log odds like the weights of learned words.
DEFAULT_WEIGHT = 6.0
# Intercept and slope on log(1 + evidence) when there are no labels. Gives a score of 0.5 at half of DEFAULT_WEIGHT.
DEFAULT_CALIBRATION = (-3 * math.log1p(DEFAULT_WEIGHT / 2), 3.0)

MAX_LEARNED_WORDS = 50_000
MAX_WORD_LENGTH = 64
MIN_TOXIC_DOCUMENTS = 2
MIN_TOXIC_SHARE = 0.6
WORDS_ATTRIBUTED_PER_DOCUMENT = 5

_WORD = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
_TOKEN = regex.compile(rf'{_WORD}|[.!?;"“”«»\n]')
_CLASSES = {
    word: (name,) for name, words in CLASS_WORDS.items() for word in words.split()
}
_CLASSES |= {"won't": ("intent", "negation"), "\n": ("line_end",)}
_HARM_VERBS = frozenset(CLASS_WORDS["harm"].split())


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon, a clause grammar and a logistic calibration from evidence to probability."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, DEFAULT_WEIGHT)
    )
    grammar: Transducer = field(default_factory=clause_grammar)
    calibration: tuple[float, float] = DEFAULT_CALIBRATION

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each matched clause and its weight: the summed weight of its flagged tokens times the path weight."""
        tokens = _TOKEN.findall(text.lower().replace("’", "'") + "\n")
        if _HARM_VERBS.isdisjoint(tokens) and self.insults.keys().isdisjoint(tokens):
            return
        state = self.grammar.start
        clause_start = 0
        match_weight = 0.0
        path_weight = 1.0
        for pos, token in enumerate(tokens):
            for symbol in _CLASSES.get(token) or (
                "insult" if token in self.insults else "word",
            ):
                state, output, arc_weight = self.grammar.arcs[state, symbol]
                path_weight *= arc_weight
                if "abuse" in output or "threat" in output:
                    match_weight += self.insults.get(token, DEFAULT_WEIGHT)
                elif symbol in CLAUSE_ENDS:
                    if match_weight:
                        yield " ".join(
                            tokens[clause_start:pos]
                        ), match_weight * path_weight
                    clause_start = pos + 1
                    match_weight = 0.0
                    path_weight = 1.0

    def match_all(self, texts: pa.Array) -> pa.ListArray:
        arrow_type = pa.list_(pa.struct({"words": pa.string(), "weight": pa.float64()}))
        return pa.array(
            [list(self.clauses(text)) for text in texts.to_pylist()], arrow_type
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add the ``clauses`` matched in the full ``text``, their total weight as ``evidence``, and a ``score`` in [0, 1].

    Text with no matches, including null or empty text, has zero evidence and the lowest score. An abusive clause has
    the same weight regardless of text length. No shuffle is required.
    """
    model = model or ToxicityModel()
    intercept, slope = model.calibration
    return_type = "array<struct<words: string, weight: double>>"
    clauses = map_column(
        docs.sparkSession, model.match_all, text_or_empty(), return_type
    )
    return (
        with_fields(docs, F.struct(clauses.alias("clauses")))
        .withColumn(
            "evidence",
            F.aggregate(
                "clauses", F.lit(0.0), lambda acc, clause: acc + clause["weight"]
            ),
        )
        .withColumn("score", 1 / (1 + F.exp(-intercept - slope * F.log1p("evidence"))))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and materialize up to ``max_examples`` distinct labelled texts. Only the sampled texts are shuffled."""
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels_df = grouped_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    grouped_by_hash = (
        texts_df.drop("text").join(doc_labels_df, "doc_id").groupBy("text_hash")
    )
    deduplicated_df = grouped_by_hash.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sample_df = deduplicated_df.orderBy("text_hash").limit(max_examples)
    return materialize(
        texts_df.join(F.broadcast(sample_df), ["doc_id", "text_hash"])
        .drop("doc_id")
        .distinct()
    )


def _attribute_toxicity(candidates_df: DataFrame) -> dict[str, float]:
    """Attribute each toxic text to its top candidate words and return the weights of the accepted words.

    A word is accepted if at least ``MIN_TOXIC_DOCUMENTS`` texts are attributed to it and they outnumber the clean
    texts containing it. Each text is attributed to its candidates in descending weight order until
    ``WORDS_ATTRIBUTED_PER_DOCUMENT`` of them are accepted, so rejected words don't count towards the limit. All words
    are re-evaluated until convergence, which is guaranteed because each word depends only on higher-ranked words.
    """
    text_window = Window.partitionBy("text_hash").orderBy(F.desc("weight"), "word")
    accepted_before = F.count("accepted").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_support = (F.col("count") >= MIN_TOXIC_DOCUMENTS) & (
        F.col("count") > F.col("in_clean")
    )
    previous = {}
    accepted = dict(candidates_df.select("word", "weight").distinct().collect())
    while accepted != previous:
        words_df = candidates_df.sparkSession.createDataFrame(
            pa.table({"word": pa.array(list(accepted), pa.string())})
        )
        flagged_df = candidates_df.join(
            F.broadcast(words_df.withColumn("accepted", F.lit(True))), "word", "left"
        )
        top_df = flagged_df.withColumn("taken", accepted_before).filter(
            F.col("taken") < WORDS_ATTRIBUTED_PER_DOCUMENT
        )
        supported_df = (
            top_df.groupBy("word", "weight", "in_clean").count().filter(has_support)
        )
        previous = accepted
        accepted = dict(supported_df.select("word", "weight").collect())
    return accepted


def _learn_insults(examples_df: DataFrame) -> dict[str, float]:
    """Learn a lexicon of words that occur mostly in toxic texts, weighted by their log odds ratio.

    Each toxic text is attributed only to its highest-weighted candidates, and a word needs more attributions than
    there are clean texts containing it. This excludes harmless words from a text with many near duplicates. Known
    insults are retained unless the labels show them to be harmless.
    """
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    prior = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
    normalized_text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    words = F.array_distinct(F.regexp_extract_all(normalized_text, F.lit(_WORD), 0))
    doc_words_df = examples_df.select(
        "text_hash", "toxic", F.explode(words).alias("word")
    )
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    is_known = F.col("word").isin(KNOWN_INSULTS)
    counts_df = doc_words_df.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    weight = F.log((n_toxic + prior) / (n_clean + 1 - prior)) - math.log(
        prior / (1 - prior)
    )
    is_predictive = (
        (n_toxic >= MIN_TOXIC_DOCUMENTS)
        & (n_toxic >= MIN_TOXIC_SHARE * (n_toxic + n_clean))
        & (weight >= 1)
    )
    is_eligible = ~F.col("word").isin(list(_CLASSES)) & (
        F.length("word") <= MAX_WORD_LENGTH
    )
    weighted_df = counts_df.filter(is_known | (is_predictive & is_eligible)).withColumn(
        "weight", weight
    )
    candidates_df = materialize(
        weighted_df.orderBy(~is_known, F.desc("weight"), "word").limit(
            MAX_LEARNED_WORDS
        )
    )
    occurrences_df = doc_words_df.filter("toxic").join(
        F.broadcast(candidates_df.filter(is_predictive)), "word"
    )
    learned_weights = _attribute_toxicity(
        materialize(occurrences_df.select("text_hash", "word", "weight", "in_clean"))
    )
    harmless_rows = candidates_df.filter(
        is_known & (n_clean > n_toxic + MIN_TOXIC_DOCUMENTS)
    ).collect()
    insults = dict.fromkeys(
        set(KNOWN_INSULTS) - {row["word"] for row in harmless_rows}, DEFAULT_WEIGHT
    )
    return insults | {
        word: max(weight, insults.get(word, 0.0))
        for word, weight in learned_weights.items()
    }


def _calibrate(
    scored_df: DataFrame, prior_strength: float = 0.25, num_iter: int = 200
) -> tuple[float, float]:
    """Fit the logistic calibration to a histogram of the evidence using Newton's method.

    The fit starts from ``DEFAULT_CALIBRATION`` and is regularized towards it.
    """
    histogram = (
        scored_df.groupBy(F.round(F.log1p("evidence"), 2))
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    log_evidence, n_toxic, n_total = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefs = np.array(DEFAULT_CALIBRATION)
    for _ in range(num_iter):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (n_total * probs - n_toxic) + prior_strength * (
            coefs - DEFAULT_CALIBRATION
        )
        hessian = features.T * (
            n_total * probs * (1 - probs)
        ) @ features + prior_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    grammar: Transducer | None = None,
) -> ToxicityModel:
    """Train on up to ``max_examples`` distinct texts with an id in ``labels``, whose ``toxic`` column is 0 or 1.

    The lexicon is learned from 80% of the texts, and the rest are held out for calibration. Null labels and ids are
    ignored. Texts are deduplicated, and conflicting labels resolve to toxic. Returns the default model if there are
    no labels.
    """
    examples_df = _sample_examples(docs, labels, max_examples)
    held_out = F.pmod("text_hash", F.lit(5)) == 0
    model = ToxicityModel(
        _learn_insults(examples_df.filter(~held_out)), grammar or clause_grammar()
    )
    return replace(
        model,
        calibration=_calibrate(with_toxicity(examples_df.filter(held_out), model)),
    )
