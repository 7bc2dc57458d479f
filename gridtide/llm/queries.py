"""Queries that run the operators with production settings on a directory of Parquet tables.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm.byte_bpe import (
    BytePairCodec,
    read_ranks,
    with_decoded_bytes,
    with_token_ids,
)
from gridtide.llm.exact_dedup import find_exact_duplicates
from gridtide.llm.html_text import with_main_text
from gridtide.llm.language_id import train_language_model, with_language
from gridtide.llm.packing import pack_documents
from gridtide.llm.quality import assess_quality
from gridtide.llm.simhash import find_near_duplicates
from gridtide.llm.toxicity import train_toxicity_model, with_toxicity
from gridtide.llm.url_filter import SiteRule, with_url_verdict
from gridtide.sources.tables import table_path

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_file(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and add a checksum of each chunk's token ids."""
    chunks_df = pack_documents(
        docs,
        vocabulary_file(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        sequence_length=2048,
    )
    return chunks_df.select(
        *chunks_df.columns[:3],
        F.crc32("token_ids").alias("ids_crc32"),
        *chunks_df.columns[3:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching site rule or terms."""
    verdicts_df = with_url_verdict(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text measures, filter decision and probability of being good quality."""
    measure_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *measure_cols, "base_failed", "kept", "quality")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    groups_df = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    codec = BytePairCodec(read_ranks(vocabulary_file(BYTE_PAIR_RANKS)))
    encoded_df = with_token_ids(read_corpus_table(spark, data_dir, "documents"), codec)
    return with_decoded_bytes(encoded_df, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking at Hamming distance <= 2."""
    clusters_df = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
