"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on its own input. All but the last are filters
that return a subset of the input rows with every column unchanged, regardless of column names. Empty input produces
empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtide.llm.exact_dedup import drop_exact_duplicates
from gridtide.llm.language_id import filter_by_language, train_language_model
from gridtide.llm.quality import keep_good_quality
from gridtide.llm.queries import read_corpus_table, training_pieces
from gridtide.llm.simhash import drop_near_duplicates
from gridtide.sinks.releases import MAIN_TABLE, OutputFolder
from gridtide.sinks.scratch import create_scratch_folder, short_lived_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or is not in a recognisable language.

    Rows without a ``lang`` are excluded from training but filtered like any other. Duplicate rows are preserved.
    """
    return filter_by_language(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, highly repetitive or likely low-quality texts. Duplicate rows get the same outcome."""
    return keep_good_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments with their ids. Null text is treated as empty."""
    return training_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, passing data between stages as Parquet on shared storage.

    If ``workspace`` is set, the intermediate files outlive the application and an interrupted run resumes after its
    last completed stage. Use a separate workspace for each corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = workspace or create_scratch_folder(spark, "corpus")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        output = OutputFolder(spark, f"{workspace}/{name}")
        if not output.current():
            with short_lived_tables(spark):
                output.publish(MAIN_TABLE, stage(spark, docs, sf_dir))
        docs = output.read(MAIN_TABLE)
    return final_stage(spark, docs, sf_dir)
