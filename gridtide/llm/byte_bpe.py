"""Byte-level byte-pair encoding (BPE) and decoding from a rank table, using a segment tree to select each merge."""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import concat_lists, map_column
from gridtide.llm.documents import text_or_empty, with_fields

# Pre-tokenization pattern: contractions; words, numbers and symbols with an optional leading space; and whitespace.
# A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


class SegmentTrees:
    """A batch of min segment trees, one per row of ``ranks``. The row width must be a power of two.

    Each node packs a rank into its high 32 bits and a position into its low 32 bits, so ties resolve to the leftmost
    position.
    """

    def __init__(self, ranks: np.ndarray):
        num_trees, self.width = ranks.shape
        nodes = np.empty((num_trees, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << 32 | np.arange(self.width)
        level_size = self.width
        while level_size := level_size // 2:
            children = nodes[:, 2 * level_size : 4 * level_size]
            nodes[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def minimum(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given trees."""
        roots = self.nodes[tree_indices * 2 * self.width + 1]
        return roots >> 32, roots & _LOW_32_BITS_MASK

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set the ranks at the given leaf positions and recompute their ancestors."""
        base = tree_indices * 2 * self.width
        node = positions + self.width
        self.nodes[base + node] = ranks << 32 | positions
        for _ in range(self.width.bit_length() - 1):
            child, node = base + node, node >> 1
            self.nodes[base + node] = np.minimum(
                self.nodes[child], self.nodes[child ^ 1]
            )


class BytePairCodec:
    """Byte-level BPE encoder and decoder. ``ranks`` must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        merges[NO_MERGE << 32 | NO_MERGE] = NO_MERGE
        self.pairs, self.merged = np.array(sorted(merges.items())).T.copy()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], NO_MERGE)

    def _merge(self, ids: np.ndarray) -> None:
        """Apply BPE merges in place, lowest rank first, vectorized across rows.

        Each token is stored at the position of its first byte. All other positions, always including the last in each
        row, hold ``NO_MERGE``. Tokens form a circular doubly linked list with that last position as its sentinel, so
        row boundaries need no special handling.
        """
        num_rows, width = ids.shape
        next_pos, prev_pos = (
            np.tile((np.arange(width) + step) % width, (num_rows, 1))
            for step in (1, -1)
        )
        trees = SegmentTrees(self._pair_ranks(ids, np.roll(ids, -1, axis=1)))
        rows = np.arange(num_rows)
        while len(rows := rows[trees.minimum(rows)[0] != NO_MERGE]):
            merged_id, pos = trees.minimum(rows)
            left = prev_pos[rows, pos]
            removed_pos = next_pos[rows, pos]
            right = next_pos[rows, removed_pos]
            ids[rows, pos], ids[rows, removed_pos] = merged_id, NO_MERGE
            next_pos[rows, pos], prev_pos[rows, right] = right, pos
            dirty_rows = np.tile(rows, 3)
            dirty_pos = np.concatenate([left, pos, removed_pos])
            ranks = self._pair_ranks(
                ids[dirty_rows, dirty_pos],
                ids[dirty_rows, next_pos[dirty_rows, dirty_pos]],
            )
            trees.update(dirty_rows, dirty_pos, ranks)

    def _encode_alike(self, pieces: list[bytes], width: int) -> pa.ListArray:
        """Encode a batch of pieces shorter than ``width`` bytes. A piece in the vocabulary maps directly to its id."""
        ids = np.full((len(pieces), width), NO_MERGE)
        lengths = np.fromiter(map(len, pieces), int)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        piece_ids = np.array([self.ranks.get(piece, NO_MERGE) for piece in pieces])
        is_token = piece_ids != NO_MERGE
        ids[is_token, 0], ids[is_token, 1:] = piece_ids[is_token], NO_MERGE
        self._merge(ids)
        is_valid = ids != NO_MERGE
        return pa.ListArray.from_arrays(
            np.append(0, is_valid.sum(axis=1).cumsum()), ids[is_valid].astype(np.int32)
        )

    def _encode_pieces(
        self, pieces: pa.BinaryArray, positions_per_batch: int = 1 << 16
    ) -> pa.ListArray:
        """Encode each piece, bucketing by tree width and processing ``positions_per_batch`` positions at a time."""
        widths = 2 ** np.frexp(pc.binary_length(pieces).to_numpy())[1].astype(int)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            bucket, batch_size = pieces.filter(widths == width).to_pylist(), max(
                1, positions_per_batch // width
            )
            encoded += [
                self._encode_alike(bucket[i : i + batch_size], width)
                for i in range(0, len(bucket), batch_size)
            ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces are deduplicated, so each distinct piece is encoded once."""
        pretokenized = pa.concat_arrays(
            [
                pa.array([self.pattern.findall(text)], pa.list_(pa.string()))
                for text in texts.to_pylist()
            ]
        )
        pieces = pretokenized.values.cast(pa.binary()).dictionary_encode()
        return concat_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices),
            pretokenized.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens))),
            flat,
            None,
        )
        offsets = np.append(
            0, pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def with_token_ids(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text`` without truncation or special tokens.

    Null or empty text yields no tokens. Encoding an n-byte piece is O(n log n), so a very long word does not stall a
    task. No shuffle is required.
    """
    ids = map_column(docs.sparkSession, codec.encode, text_or_empty(), "array<int>")
    return with_fields(docs, F.struct(ids.alias("token_ids")))


def with_decoded_bytes(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if the list is null or contains an unknown id.

    The column is binary rather than string because a slice of a document's ids may end in the middle of a character.
    """
    ids = F.col("token_ids").cast("array<int>")
    return df.withColumn(
        "decoded", map_column(df.sparkSession, codec.decode, ids, "binary")
    )
