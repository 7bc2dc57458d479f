"""Language identification using sparse multinomial logistic regression on character n-gram TF-IDF features."""

import functools
import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import map_column, iter_slices
from gridtide.llm.documents import filter_rows, text_or_empty, with_fields
from gridtide.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from gridtide.shipping import ship_library

UNDETERMINED = "und"
LONGEST_NGRAM = 4
HASH_BITS = 17
# The model stores one weight per hash bucket and language, so this caps its size at 128 MB.
MAX_LANGUAGES = 256
# Every Nth sampled text is held out from training for calibration.
CALIBRATION_EVERY = 5

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(2654435761)


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that preserves letters and combining marks and maps the rest to a space."""
    codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (
            code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
            for code in codes
        ),
        np.uint32,
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of all lowercased n-grams. Both are empty if the text has no letters."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int32), np.empty(0, int)
    codes = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_letter = codes != _SPACE
    codes = codes[np.append(True, is_letter[1:] | is_letter[:-1])]
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] ^ codes[length:]) * _HASH_MULTIPLIER)
    return np.unique(
        (np.concatenate(hashes) >> (32 - HASH_BITS)).view(np.int32), return_counts=True
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with per-bucket IDF, a bucket-by-language weight matrix and a softmax temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's hash buckets and L2-normalized TF-IDF values, using logarithmic term frequency."""
        buckets, counts = count_ngrams(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[buckets]
        return buckets, values / (np.linalg.norm(values) or 1)

    def vectorize(self, texts: pa.Array) -> pa.StructArray:
        buckets, values = zip(*map(self.features, texts.to_pylist()))
        columns = [
            pa.array(buckets, pa.list_(pa.int32())),
            pa.array(values, pa.list_(pa.float32())),
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "values"])

    def _predict_one(self, text: str) -> tuple[str, float]:
        buckets, values = self.features(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = softmax(
            (values @ self.weights.take(buckets, axis=0)).astype(float)
            / self.temperature
        )
        return self.languages[probabilities.argmax()], probabilities.max()

    def predict(self, texts: pa.Array) -> pa.StructArray:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [self._predict_one(text) for text in texts.to_pylist()], result_type
        )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << HASH_BITS, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            for text in texts.to_pylist():
                doc_freqs[count_ngrams(text)[0]] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF over all labelled rows. Each task emits one partial count per bucket."""
    ship_library(labelled.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        _count_documents, "bucket long, documents long"
    )
    buckets, counts = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    doc_freqs = np.zeros(1 << HASH_BITS)
    doc_freqs[buckets.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, model: LanguageModel, sizes: dict[str, int], max_examples: int
) -> list[Example]:
    """Sample up to ``max_examples`` distinct texts in hash order, roughly balanced across languages.

    Duplicates are sampled together, so ``sizes`` must count each language's distinct texts rather than its rows.
    """
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, n in sizes.items()
            for item in (lang, max_examples / len(sizes) / n)
        )
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    sampled = labelled.filter(hash_fraction < rates[F.col("lang")]).distinct()
    vector_schema = "buckets array<int>, values array<float>"
    vector = map_column(
        labelled.sparkSession, model.vectorize, F.col("text"), vector_schema
    )
    vectors = with_fields(sampled, vector).select(
        F.hash("text").alias("order"), "lang", "buckets", "values"
    )
    table = vectors.orderBy("order", "lang").limit(max_examples).toArrow()
    return [
        Example(
            buckets.values.to_numpy(),
            values.values.to_numpy(),
            model.languages.index(lang.as_py()),
        )
        for lang, buckets, values in zip(
            table["lang"], table["buckets"], table["values"]
        )
    ]


def train_language_model(
    docs: DataFrame, max_examples: int = 4000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on at most
    ``max_examples`` deduplicated, untruncated texts. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(text_or_empty().alias("text"), F.col("lang").cast("string"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_stats = labelled.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    counts = language_stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    sizes = {lang: num_distinct for lang, _, num_distinct in counts}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    model = LanguageModel(
        tuple(sizes),
        _inverse_document_frequencies(labelled, sum(count for _, count, _ in counts)),
    )
    if not sizes:
        return model
    examples = _sample_examples(labelled, model, sizes, max_examples)
    holdout_set = examples[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
    train_set = [
        example
        for index, example in enumerate(examples, 1)
        if index % CALIBRATION_EVERY
    ]
    # Train on held-out examples of languages missing from the training set, such as those with a single text.
    train_labels = {example.label for example in train_set}
    train_set += [
        example for example in holdout_set if example.label not in train_labels
    ]
    weights = optimizer.fit(train_set, 1 << HASH_BITS, len(sizes))
    temperature = fit_temperature(
        weights, [example for example in holdout_set if example.label in train_labels]
    )
    return replace(model, weights=weights, temperature=temperature)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its calibrated probability ``score``, using only the full ``text``.

    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties resolve to the first language by name. No shuffle is required.
    """
    prediction = map_column(
        docs.sparkSession,
        model.predict,
        text_or_empty(),
        "lang_pred string, score double",
    )
    return with_fields(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot classify, so it only drops
    texts that have no letters.
    """

    def apply_filter(df: DataFrame) -> DataFrame:
        if not model.languages:
            return df.filter(text_or_empty().rlike(r"\p{L}"))
        is_target_language = F.col("lang_pred").isin(
            list(model.languages if languages is None else languages)
        )
        return with_language(df, model).filter(
            is_target_language & (F.col("score") >= min_score)
        )

    return filter_rows(docs, ["text"], apply_filter)
