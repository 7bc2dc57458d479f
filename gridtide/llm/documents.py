"""Helpers for document DataFrames, shared by all operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.sources.tables import require_columns

# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive ``struct`` expression as a column, replacing columns of the same name.

    The ``inline`` generator evaluates the struct once per row, even if several downstream filters reference its fields.
    """
    new_cols = df.select(struct).schema[0].dataType.names
    alias_to_name = {f"_carried_{index}": name for index, name in enumerate(df.columns)}
    retained_cols = {
        alias: name
        for alias, name in alias_to_name.items()
        if name.lower() not in new_cols
    }
    expanded = df.select("*", F.inline(F.array(struct))).toDF(*alias_to_name, *new_cols)
    return expanded.select(*retained_cols, *new_cols).toDF(
        *retained_cols.values(), *new_cols
    )


def filter_rows(
    docs: DataFrame,
    input_cols: Iterable[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter ``docs`` with ``filter_fn``, preserving the original columns.

    Columns outside ``input_cols`` get temporary aliases so that columns added by ``filter_fn`` cannot overwrite them.
    """
    require_columns(docs, input_cols)
    aliases = [
        name if name in input_cols else f"_other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def keep_selected_documents(
    docs: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` that ``select_fn`` returns.

    ``select_fn`` receives composite keys as ``doc_id``. They sort like the original ids, nulls last, and distinguish
    different rows that share an id.
    """

    def filter_selected(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("text", F.to_json(F.struct(*df.drop("text").columns)))
        # Keys read back from storage have nullable fields. Casting in the join would shuffle the texts a second time.
        key_type = f"struct<missing: boolean, doc_id: {dict(df.dtypes)['doc_id']}, hash: bigint>"
        keyed = df.withColumn(
            "key", F.struct(F.isnull("doc_id"), "doc_id", row_hash).cast(key_type)
        )
        selected = select_fn(keyed.select(F.col("key").alias("doc_id"), "text")).select(
            F.col("doc_id").alias("key")
        )
        return keyed.dropDuplicates(["key"]).join(selected, "key", "left_semi")

    return filter_rows(docs, ["doc_id", "text"], filter_selected)
