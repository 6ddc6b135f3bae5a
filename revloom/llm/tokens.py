"""Token ids and counts from a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. If a tokenizer treats whitespace only as a delimiter, each
worker caches token ids per word, which is several times faster and produces identical ids. Other
tokenizers encode whole texts.
"""

import os
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from revloom.functions.expressions import ColumnOrName, or_empty
from revloom.llm.batches import release_memory

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Ids are stored as bytes: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The cache and batch size limits cap a worker's memory at about 150 MB.
_MAX_KNOWN_BYTES = 48 << 20
_BYTES_AT_ONCE = 2 << 20

_PROBE = " It's  2 o'clock,\tisn't it ?\r\n\nΟΔΟΣ e ́ 12 3\x0b-\x0c- 語 "


class Vocabulary:
    """Expose a tokenizer as column functions. Its file is read once and broadcast to executors.

    Defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. Null texts are treated as
    empty, no special tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._encoder = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def ids(self, text: ColumnOrName) -> Column:
        """Return the token ids of a text as packed ``ID_TYPE`` bytes."""
        return self._apply(text, lambda ids: ids, "binary")

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of tokens in a text."""

        def count_tokens(ids: pa.Array) -> pa.Array:
            return pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_TYPE.itemsize)

        return self._apply(text, count_tokens, "bigint")

    def _apply(self, text: ColumnOrName, finish, result_type: str) -> Column:
        broadcast = self._encoder

        @arrow_udf(result_type)
        def tokenize(texts: pa.Array) -> pa.Array:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = CachingEncoder(
                    broadcast.value["definition"]
                )
            encoder = broadcast.value["encoder"]
            return pa.concat_arrays(
                [finish(encoder.encode(batch)) for batch in _batch_texts(texts)]
            )

        return tokenize(make_valid_utf8(or_empty(text)))


class CachingEncoder:
    """A tokenizer with a per-word cache, for use within a single process."""

    def __init__(self, definition: str, max_known_bytes: int = _MAX_KNOWN_BYTES):
        self._definition = definition
        self._known = _WordCache(max_known_bytes)

    def __del__(self):
        """Release memory for the next stage when the worker drops its encoder."""
        vars(self).clear()
        release_memory()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ``ID_TYPE`` bytes. ``texts`` must not contain nulls."""
        if not self._ignores_white_space:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
            )

        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.binary())
        ids = self._known.ids(distinct_words, self._learn).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _learn(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches, joined by a separator token that cannot occur in a word."""
        separator_id = self._word_tokenizer.token_to_id("\n")
        for batch in batched(words, 256):
            joined = [b"\n".join(batch).decode()]
            (encoded,) = self._word_tokenizer.encode_batch_fast(
                joined, add_special_tokens=False
            )
            ids = np.array(encoded.ids, ID_TYPE)
            data, width = ids.tobytes(), ID_TYPE.itemsize
            offsets = [
                -width,
                *(width * np.flatnonzero(ids == separator_id)).tolist(),
                len(data),
            ]
            yield from (data[start + width : end] for start, end in pairwise(offsets))

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _word_tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        texts = [_PROBE, *_PROBE.split()]
        full_text, *words = self._load().encode_batch_fast(
            texts, add_special_tokens=False
        )
        return full_text.ids == [token for word in words for token in word.ids]


class _WordCache:
    """A cache of words and their token ids in one buffer, using a third of the memory of a dict.

    Even entries are words, starting with the empty string, and each is followed by its ids. A
    word's hash selects a slot that points to a candidate entry. If a colliding word has overwritten
    that slot, the word is re-encoded.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._data = bytearray()
        self._offsets = array("i", [0, 0, 0])
        self._slots = np.zeros(max_bytes // 8, np.int32)

    def ids(
        self, words: pa.Array, encode: Callable[[list[bytes]], Iterator[bytes]]
    ) -> pa.Array:
        """Return the token ids of the distinct ``words``, calling ``encode`` on cache misses."""
        if len(self._data) > self._max_bytes:
            self._forget_later_half()
        word_array = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, word_array), np.int64) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._read(entries), words).to_numpy(
            zero_copy_only=False
        )

        new_words = word_array[is_miss].tolist()
        chunks = list(
            chain.from_iterable(zip(new_words, encode(new_words), strict=True))
        )
        new_entries = len(self._offsets) - 1 + 2 * np.arange(len(new_words))
        entries[is_miss] = self._slots[slots[is_miss]] = new_entries
        self._offsets.extend(accumulate(map(len, chunks), initial=self._offsets.pop()))
        self._data += b"".join(chunks)
        return self._read(entries + 1)

    def _read(self, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            entries
        )

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        n_entries = (bisect_right(self._offsets, self._max_bytes // 2) - 1) // 2 * 2
        del self._offsets[n_entries + 1 :], self._data[self._offsets[-1] :]
        self._slots[self._slots >= n_entries] = 0


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split texts into batches of about ``_BYTES_AT_ONCE`` bytes, always yielding at least one."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_AT_ONCE
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]
