import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtide.llm.exact_dedup import (
    _aggregate_by_salt,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("without_python")

LONG = prose(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\t\r\n b",
    " a b",
    "A b",
    "a\xa0b",
    "\n",
    LONG,
    LONG + "!",
    LONG,
    *["hot", "not"] * 40,
]


def normalised(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 2],
    ids=["sha256", "colliding"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    contents = list(map(normalised, TEXTS))
    keep_ids = list(map(contents.index, contents))
    expected = [
        (keep_id, keep_ids.count(keep_id), keep_id == doc_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, TEXTS), "digest", "kept", "salt"),
        digest,
    )
    assert collect_by_doc_id(result_df, "keep_id", "group_size", "kept") == expected
    if digest is sha256:
        assert collect_by_doc_id(result_df, "digest") == [
            hashlib.sha256(text.encode()).hexdigest() for text in contents
        ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, list("aaaabcc"), [None, 5, 5, 7, 5, None, None]), "key", "kept"
    )
    actual = Counter(map(tuple, find_exact_duplicates(docs).drop("digest").collect()))
    group_a_rows = [
        (None, 5, 4, False),
        (5, 5, 4, True),
        (5, 5, 4, False),
        (7, 5, 4, False),
    ]
    assert actual == Counter(
        [*group_a_rows, (5, 5, 1, True), (None, None, 2, True), (None, None, 2, False)]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    passthrough = ("mine",) * 3
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        [(5, "a", *passthrough), (5, "b", *passthrough), (None, "c", *passthrough)]
    )


def test_salting_splits_hot_key_into_partial_aggregates(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 6000, numPartitions=12).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    partial_df = _aggregate_by_salt(
        docs.selectExpr("doc_id", "text AS content", "text AS digest")
    )
    assert partial_df.agg(F.max("group_size"), F.count("content")).first() == (
        pytest.approx(333, abs=2),
        6,
    )
    kept_counts_df = (
        find_exact_duplicates(docs).groupBy("group_size").agg(F.count_if("kept"))
    )
    assert dict(kept_counts_df.collect()) == {1: 4000, 2000: 1}


def test_deduplication_shuffles_texts_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_exact_duplicates(documents(spark, ["a", "a"])).explain()
    plan_above_scan, *_ = capsys.readouterr().out.partition("Scan")
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
