"""Exact deduplication using a three-stage salted aggregation, which spreads large duplicate groups across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.documents import WHITE_SPACE, keep_selected_documents, text_or_empty
from gridtide.operators.skew import find_hot_keys
from gridtide.sinks.scratch import materialize


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _aggregate_by_salt(texts: DataFrame) -> DataFrame:
    """Materialize one row per digest, salt and content, with its sorted ``members``.

    The partial aggregation deduplicates content within each partition, and the final aggregation merges partitions
    that share a salt. Only hot digests are salted, so only they retain ``content`` for the third stage.
    """
    salted = texts.join(find_hot_keys(texts, "digest"), "digest", "left")
    member = F.struct(F.isnull("doc_id").alias("missing"), "doc_id")
    aggregated = (
        salted.withColumn("salt", F.spark_partition_id() % F.col("_salts"))
        .groupBy("digest", "salt", "content")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.count("*").alias("group_size"),
        )
    )
    return materialize(
        aggregated.select(
            F.struct(
                F.col("members")[0].alias("member"),
                F.monotonically_increasing_id().alias("id"),
            ).alias("leader"),
            F.when(F.col("salt").isNotNull(), F.col("content")).alias("content"),
            "digest",
            "members",
            "group_size",
        )
    )


def _combine_salted_groups(aggregated: DataFrame) -> DataFrame:
    """Add each text's ``winner`` and total ``group_size`` across all salts, without merging the member lists."""
    unsalted = aggregated.filter(F.isnull("content"))
    salted = aggregated.filter(F.isnotnull("content"))
    content_window = Window.partitionBy("digest", "content")
    group_stats = salted.select(
        "leader",
        F.min("leader").over(content_window).alias("winner"),
        F.sum("group_size").over(content_window).alias("group_size"),
    )
    combined = salted.drop("group_size").join(group_stats, "leader")
    return unsalted.withColumn("winner", F.col("leader")).unionByName(combined)


def find_exact_duplicates(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``digest`` for every row.

    Texts are duplicates if they match after whitespace normalization; null is treated as empty. Every stage groups
    by the full content as well as the digest, so hash collisions never merge different texts. The texts are shuffled
    once, regardless of length.

    The smallest id in each group is retained, with nulls ordered last. Exactly one row per group is marked ``kept``,
    even when rows or ids are repeated.
    """
    texts = docs.select(
        "doc_id", normalize_whitespace(text_or_empty()).alias("content")
    )
    groups = _combine_salted_groups(
        _aggregate_by_salt(texts.withColumn("digest", hash_fn(F.col("content"))))
    )
    return groups.select("*", F.posexplode("members").alias("place", "member")).select(
        "member.doc_id",
        F.col("winner.member.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("leader") == F.col("winner")) & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_exact_duplicates` marks as ``kept``."""
    return keep_selected_documents(
        docs, lambda df: find_exact_duplicates(df).filter("kept")
    )
