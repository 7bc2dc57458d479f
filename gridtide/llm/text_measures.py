"""Document-level text statistics, computed with built-in column expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.llm.documents import WHITE_SPACE

WINDOW_WORDS = 3


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it for every array element."""
    return F.transform(F.array(value), func)[0]


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` occurs more than once. Sorting ``values`` must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return _evaluate_once(F.sort_array(values), find_adjacent_duplicates)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams of ``WINDOW_WORDS`` words that occur more than once.

    Each n-gram is first packed into a long for sorting, with its hash in the high bits and its position in the low
    bits. Only n-grams that share a hash are then compared by text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    packed_hashes = F.transform(
        starts, lambda pos: F.shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos
    )
    candidates = _filter_duplicate_elements(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    ngrams = F.transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(2**32 - 1).cast("int")),
    )
    duplicates = _filter_duplicate_elements(ngrams, lambda ngram: ngram["text"])
    covered = F.flatten(
        F.transform(
            duplicates,
            lambda ngram: F.sequence(ngram["at"], ngram["at"] + WINDOW_WORDS - 1),
        )
    )
    return F.when(
        F.size(words) >= WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def text_measures(text: Column) -> Column:
    """Return a struct of counts for non-null text. All counts are 0 for empty text. Lengths are in code points.

    Words are runs of non-whitespace characters, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line, ``n_closed_lines`` counts lines with terminal punctuation, and ``n_letterless`` counts
    words with no letters.
    """
    word_character = f"[^{WHITE_SPACE}]"
    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(f"{word_character}+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(word_character)).alias(
            "lines"
        ),
        # Keep only uppercase letters, digits and symbols, so the per-class character counts scan a short string.
        F.regexp_replace(
            text, rf"[a-z{WHITE_SPACE}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+", ""
        ).alias("marks"),
    )

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residual_chars = parts["marks"]
        letterless_pattern = (
            rf"[{WHITE_SPACE}][^\p{{L}}{WHITE_SPACE}]++(?!{word_character})"
        )
        terminated_lines = F.filter(
            lines,
            lambda line: F.right(F.rtrim(line), F.lit(2)).rlike('[.!?…:"”»。！？।؟]'),
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(residual_chars, r"#*$%\&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _evaluate_once(words, _count_words_in_repeated_windows),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(terminated_lines),
            "n_letterless": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(letterless_pattern)
            ),
            "n_non_letters": _count_characters(residual_chars, r"\P{L}"),
            "n_capitals": _count_characters(residual_chars, r"\p{Lu}"),
            "n_digits": _count_characters(residual_chars, r"\p{Nd}"),
            "n_exclamations": _count_characters(residual_chars, "!"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _evaluate_once(text_parts, compute_counts)
