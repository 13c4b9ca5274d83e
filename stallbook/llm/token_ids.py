"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from stallbook.functions.basics import ColumnOrName
from stallbook.llm.arrays import worker_singleton
from stallbook.llm.texts import EncodedWords, as_bytes, map_texts

# Per-worker cache limits: number of words and bytes per word. A full cache takes about 140 MB.
KNOWN_WORDS, KNOWN_WORD_BYTES = 1_000_000, 32

# An alphabetic word is Latin, Greek or Cyrillic letters, optionally followed by this punctuation.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))
_MARKS = ".,;:!?"

_ID_FORMATS = {2: "<%dH", 4: "<%dI"}


@dataclass(frozen=True)
class Encoder:
    """Encodes documents with the tokenizer file at `path`, appending `end_id` to each.

    Set `by_word` only if the tokenizer discards whitespace and uses no context across it. Each
    distinct word is then tokenized once, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def id_bytes(self) -> int:
        """Return the number of bytes needed per token id: 2 or 4."""
        max_id = max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
        return 2 if max_id < 1 << 16 else 4

    def for_tasks(
        self, spark: SparkSession, id_bytes: int = 4
    ) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes each text as packed little-endian unsigned token ids.

        Null or empty text yields just `end_id`. Special token insertion, padding and truncation
        are disabled.
        """
        if id_bytes < self.id_bytes():
            raise ValueError(f"the ids of {self.path} do not fit into {id_bytes} bytes")
        tokenizer = Tokenizer.from_file(self.path)
        id_format = _ID_FORMATS[id_bytes]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        get_cache = worker_singleton(
            spark, partial(_WordTokenCache, tokenizer, id_format)
        )
        encode = (
            _WordTokenCache.encode_by_word
            if self.by_word
            else _WordTokenCache.encode_whole
        )
        end_token = struct.pack(id_format % 1, self.end_id)
        return lambda texts: pc.binary_join_element_wise(
            encode(get_cache(), texts), end_token, b""
        )

    def ids(self, spark: SparkSession, text: ColumnOrName, id_bytes: int = 4) -> Column:
        """Return the token ids of `text` as a binary column, encoded as in `for_tasks`."""
        return map_texts(text, self.for_tasks(spark, id_bytes), pa.binary())


class _WordTokenCache(dict):
    """Lazily populated cache of packed token ids, keyed by word.

    Normalization and pre-tokenization dominate tokenizer time. Each letter's normalized form is
    therefore precomputed, so alphabetic words can go directly to the model. This fast path is
    enabled only if it matches the full tokenizer on a probe word of all letters and punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, id_format: str) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_format = id_format
        self._spellings = {}
        for letter in (
            _LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else ()
        ):
            normalized = tokenizer.normalizer.normalize_str(letter)
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                == 1
            ):
                self._spellings[ord(letter)] = pre_tokens[0][0]
        letters = "".join(map(chr, self._spellings))
        fast_ids = self._encode_letters(letters) + self._encode(_MARKS)
        self._letters = frozenset(
            letters if fast_ids == self._encode(letters + _MARKS) else ()
        )
        self._plain = f"^[{letters}]+$" if self._letters else "^$"
        cases = {
            chars.translate(self._spellings)
            for chars in (ascii_lowercase, ascii_uppercase)
        }
        self._ignores_case = len(cases) == 1

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text with the full tokenizer, bypassing the cache."""
        decoded = (text.decode(errors="replace") for text in as_bytes(texts))
        return pa.array(list(map(self._encode, decoded)), pa.binary())

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each text word by word using the cache.

        An alphabetic word's letters and trailing punctuation are looked up separately.
        """
        words = EncodedWords.split(texts.cast(pa.string()))
        vocab = words.distinct
        stripped = pc.ascii_rtrim(words.distinct, _MARKS)
        is_alpha = pc.match_substring_regex(stripped, self._plain)
        if self._ignores_case:
            vocab = pc.if_else(is_alpha, pc.ascii_lower(vocab), vocab)
        prefix_lens = pc.binary_length(pc.if_else(is_alpha, stripped, vocab)).to_numpy()
        lengths = np.stack(
            [prefix_lens, pc.binary_length(vocab).to_numpy() - prefix_lens], axis=1
        )
        offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
        buffers = [None, offsets, vocab.buffers()[2]]
        segments = pa.Array.from_buffers(
            pa.binary(), lengths.size, buffers
        ).dictionary_encode()
        encoded = map(
            self.__getitem__, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(list(encoded), pa.binary()).take(segments.indices)
        return _concat_binary_groups(
            _concat_binary_groups(ids, np.arange(0, len(ids) + 1, 2)).take(words.codes),
            words.bounds,
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        ids = (
            self._encode_letters(text)
            if self._letters.issuperset(text)
            else self._encode(text)
        )
        if len(self) < KNOWN_WORDS and len(word) <= KNOWN_WORD_BYTES:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return struct.pack(self._id_format % len(encoding), *encoding.ids)

    def _encode_letters(self, letters: str) -> bytes:
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return struct.pack(
            self._id_format % len(tokens), *[token.id for token in tokens]
        )


def _concat_binary_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")
