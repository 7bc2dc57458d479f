"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a context window."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.batches import map_column
from gridtide.llm.documents import text_or_empty, with_fields
from gridtide.llm.hilbert import hilbert_keys
from gridtide.llm.word_encoder import WordEncoder
from gridtide.operators.skew import partition_by_range
from gridtide.sinks.scratch import materialize

HASH_BUCKETS = 1024
OUTPUT_ID_TYPE = np.dtype("<u4")


class HilbertEncoder:
    """Tokenizes each text, appends ``end_id`` and computes the text's Hilbert curve key."""

    def __init__(self, encoder: WordEncoder, end_id: int, dimensions: int):
        if not 0 <= end_id < encoder.vocabulary_size:
            raise ValueError(f"the end id {end_id} is not in the vocabulary")
        if not 2 <= dimensions <= 16:
            raise ValueError(f"the curve needs 2 to 16 dimensions, not {dimensions}")
        self.encoder = encoder
        self.end = np.array(end_id, encoder.id_type).tobytes()
        self.bits = 62 // dimensions
        rng = np.random.RandomState(0)
        self.buckets = rng.randint(HASH_BUCKETS, size=encoder.vocabulary_size)
        self.directions = rng.standard_normal((dimensions, HASH_BUCKETS))

    def _cell(self, ids: np.ndarray) -> np.ndarray:
        """Map a document to grid coordinates by random projection of its hashed token frequencies.

        Taking square roots of the relative frequencies gives a unit vector in which common tokens don't dominate.
        """
        vector = np.sqrt(
            np.bincount(self.buckets[ids], minlength=HASH_BUCKETS) / max(len(ids), 1)
        )
        # The projections are standard normal, and this logistic function approximates their CDF.
        return ((1 << self.bits) - 1) / (1 + np.exp(-1.7 * (self.directions @ vector)))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        encoded = self.encoder.encode(texts)
        documents = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        columns = {
            "ids": pa.array(
                [ids.tobytes() + self.end for ids in documents], pa.binary()
            ),
            "doc_tokens": pc.add(pc.list_value_length(encoded).cast(pa.int64()), 1),
            "curve_key": hilbert_keys(
                np.array([self._cell(ids) for ids in documents]), self.bits
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _upcast_token_ids(pieces: pa.Array, id_type: np.dtype) -> pa.Array:
    widened = [
        np.frombuffer(piece, id_type).astype(OUTPUT_ID_TYPE).tobytes()
        for piece in pieces.to_pylist()
    ]
    return pa.array(widened, pa.binary())


def _stream_positions(encoded: DataFrame) -> DataFrame:
    """Compute the ``position`` of each ``row``'s first token when all documents are concatenated in curve order.

    Only keys and lengths are sorted. The sort key includes the document and row ids, so duplicates that share a curve
    key are spread across range partitions.
    """
    sort_cols = ("curve_key", "doc_id", "doc_tokens", "row")
    ranged = partition_by_range(encoded.select(*sort_cols), *sort_cols)
    totals = ranged.groupBy("range").agg(F.sum("doc_tokens").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("carry"),
    )
    local_offset = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    ) - F.col("doc_tokens")
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return ranged.join(F.broadcast(offsets), "range").select(
        "row", (F.col("carry") + local_offset).alias("position")
    )


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Explode each document into one row per sequence that it overlaps."""
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")
    seq_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    seq_start = F.col("sequence_id") * sequence_length
    start = F.greatest(doc_start, seq_start)
    return docs.withColumn("sequence_id", F.explode(seq_ids)).withColumns(
        {
            "start": start - doc_start,
            "length": F.least(doc_end, seq_start + sequence_length) - start,
            "offset": start - seq_start,
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize documents, order them along a ``dimensions``-dimensional Hilbert curve and split them into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, its ``offset`` in that sequence, ``curve_key``, and ``token_ids`` as little-endian uint32 values.

    All sequences except the last are full, and the result is independent of partitioning. Null or empty text encodes
    to just ``end_id``, and long documents span as many sequences as needed. Ties on the curve key are broken by
    ``doc_id``, nulls first. Duplicate rows are each packed separately.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence holds at least one id, not {sequence_length}")
    spark = docs.sparkSession
    encoder = WordEncoder(tokenizer_file)
    encoding = map_column(
        spark,
        HilbertEncoder(encoder, end_id, dimensions),
        text_or_empty(),
        "ids binary, doc_tokens long, curve_key long",
    )
    tokenized = with_fields(docs.select("doc_id", "text"), encoding).drop("text")
    encoded = materialize(tokenized.withColumn("row", F.monotonically_increasing_id()))
    pieces = _split_at_sequence_boundaries(
        encoded.join(_stream_positions(encoded), "row"), sequence_length
    )
    width = encoder.id_type.itemsize
    sliced_ids = F.substring(
        "ids",
        (F.col("start") * width + 1).cast("int"),
        (F.col("length") * width).cast("int"),
    )
    token_ids = map_column(
        spark,
        partial(_upcast_token_ids, id_type=encoder.id_type),
        F.col("token_ids"),
        "binary",
    )
    metadata_cols = (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )
    # Slice before upcasting so that a long document's full token ids aren't copied for each of its pieces.
    sliced = with_fields(pieces, F.struct(sliced_ids.alias("token_ids")))
    return sliced.select(*metadata_cols, token_ids.alias("token_ids"))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has the sequence's ``length``, its padded ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces.
    Trainers need the offsets to mask attention across document boundaries.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, OUTPUT_ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "length",
        F.call_function(
            "rpad", ids, F.lit(sequence_length * OUTPUT_ID_TYPE.itemsize), padding
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
