"""Small test corpora. All texts, addresses and labels in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "bb": "sch ung ein ich ber keit ver ge au ü ö zu lich ach tz ie pf mit".split(),
    "cc": "при ост ова ние ра ли ко ть сл ен да мо жи вы ня чу".split(),
}
# Regression inputs that have exposed bugs in text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  words\n",
    "ÉCOLE École İ ΟΔΟΣ ß\xa0no-break em\x1cseparator\x85next line",
    "nul\x00byte 😀👩‍👩‍👧 é ́alone 漢字かな",
    "it's I'LL <|endoftext|> 1234567 3.14 a&&b ###   \n\n\n  end  ",
]


def prose(seed: int, words: int = 120, language: str = "aa") -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 10):
        lengths = (
            rng.randint(1, 3) + (language == "aa")
            for _ in range(min(10, words - start))
        )
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: Sequence
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, and one whose name needs quoting."""
    return df.withColumns(dict.fromkeys((*names, "a.b c"), F.lit("mine")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for a single column, tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
