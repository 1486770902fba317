"""Batch tokenization of texts using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. Texts are therefore split at the tokenizer's own pre-token
boundaries, each distinct word is encoded once per worker, and Arrow reassembles the token ids in
order. The ids are identical to those the library produces for the whole text.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.batches import to_binary_array, to_byte_buffer, hash_segments

# Recommended batch size for encoding texts.
BATCH_BYTES = 4 * 1024 * 1024

_MEMO_BYTES = 96 * 1024 * 1024
_WORD_BATCH_SIZE = 256


class SharedTokenizer:
    """A tokenizer broadcast to the executors once. ``end_id`` is appended to every document.

    ``path`` is the vocabulary file, absolute or relative to the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit ids of ``texts`` and n + 1 offsets. Call inside a task."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(
                worker_state["definition"], self._end_id
            )
        return worker_state["encoder"].encode(texts)


class WordEncoder:
    """Encodes texts word by word, using a size-bounded word cache.

    Falls back to encoding whole texts if the tokenizer's pre-tokens span word boundaries.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pa.array([end_id.to_bytes(4, "little")])
        self._memo = _WordCache()

        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        delimiters = "".join(
            char for char in string.punctuation if char not in added_chars
        )
        self._cuts_between = np.zeros((256, 256), bool)
        graphic_chars = string.ascii_letters + string.digits + string.punctuation
        for before, after in (
            (graphic_chars, " \n"),
            (string.ascii_letters, delimiters),
        ):
            self._cuts_between[np.ix_(list(before.encode()), list(after.encode()))] = (
                True
            )
        if any(map(str.isspace, added_chars)) or not self._cuts_are_harmless():
            self._cuts_between[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts``, with the end id after each text, and n + 1 offsets."""
        words, text_starts = self._words(texts)
        dict_encoded = words.dictionary_encode()
        word_token_ids = self._ids_of(dict_encoded.dictionary)
        indices = np.insert(
            dict_encoded.indices.to_numpy(), text_starts[1:], len(word_token_ids)
        )
        data, offsets = to_byte_buffer(
            pa.concat_arrays([word_token_ids, self._end]).take(indices)
        )
        return data.view("<u4"), offsets[text_starts + np.arange(len(text_starts))] // 4

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading space, and each text's first word index."""
        data, offsets = to_byte_buffer(texts)
        prev_bytes = data[:-1].astype(np.uint16)
        # Two-byte characters from U+00C0 up are never whitespace, so split after them as after ".".
        prev_bytes[1:][(data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)] = ord(".")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.ravel()[(prev_bytes << 8) | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._memo.size() > _MEMO_BYTES:
            self._memo = _WordCache()
        return self._memo.get(words, self._tokenize)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary_array(np.array(ids, "<u4"), np.array(offsets))

    def _cuts_are_harmless(self) -> bool:
        """Check that splitting a probe text at every kind of boundary preserves its pre-tokens."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or token.single_word for token in added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [token for token, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probe = "".join(
            f"It{m}s 12  é\n\nb{m}{m}\nc{m} 3\n d " for m in string.punctuation
        )
        words = self._words(pa.array([probe]))[0].cast(pa.string()).to_pylist()
        return pre_tokenize(probe) == [
            token for word in words for token in pre_tokenize(word)
        ]


class _WordCache:
    """A per-word result cache backed by flat arrays, which use a third of the memory of a dict."""

    def __init__(self) -> None:
        # Sentinel entry: the maximum hash maps to the empty word, which is never looked up.
        self._words = self._results = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def size(self) -> int:
        """Return the cache size in bytes."""
        return sum(
            arr.nbytes for arr in (self._words, self._results, self._hashes, self._rows)
        )

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the results for distinct ``words``, computing and caching any misses.

        The hash only locates a candidate row. Words are then compared, so collisions are safe.
        """
        data, offsets = to_byte_buffer(words)
        hashes = hash_segments(data, offsets[:-1])
        hash_order = np.argsort(hashes)
        positions = np.empty(len(words), np.int64)
        positions[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        rows = self._rows[positions]

        misses = hash_order[
            np.asarray(pc.not_equal(self._words.take(rows), words))[hash_order]
        ]
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, compute(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._results.take(rows)
