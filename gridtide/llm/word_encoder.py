"""Encode text with a ``tokenizers`` file, caching token ids per distinct word when the tokenizer allows it."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridtide.llm.batches import concat_lists

# Per-worker memory limit for the cache of words and their token ids.
CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 500


class WordEncoder:
    """Encodes texts without added special tokens, truncation or padding.

    Words repeat often, so cache lookups are several times faster than encoding full texts. The ids are identical
    only if the tokenizer discards whitespace; otherwise each text is treated as a single word.
    """

    def __init__(self, tokenizer_file: str | os.PathLike):
        self.tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        probe = " It's  1 000\ttests,\r\n\n(all) of\x0bthem.\x0c "
        full_text_ids, per_word_ids = (
            self._encode_new(words).values for words in ([probe], probe.split())
        )
        self.discards_white_space = full_text_ids.equals(per_word_ids)
        self.known_words, self.known_ids = pa.array([], pa.string()), self._encode_new(
            []
        )

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], [[0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        values = np.fromiter(itertools.chain.from_iterable(ids), self.id_type)
        return pa.ListArray.from_arrays(np.concatenate(lengths).cumsum(), values)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self.known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_new(new_words.to_pylist())]
        )
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        texts = texts.cast(pa.string())
        if self.discards_white_space:
            word_lists = pc.ascii_split_whitespace(texts)
        else:
            word_lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        words = word_lists.values.dictionary_encode()
        return concat_lists(
            self._encode_distinct(words.dictionary).take(words.indices),
            word_lists.offsets,
        )
