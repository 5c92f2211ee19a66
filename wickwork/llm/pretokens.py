"""BPE tokenization that encodes each distinct pre-token once and caches the result.

A tokenizer never merges across pre-token boundaries, so a text's ids are the concatenated ids of its pre-tokens.
Here a pre-token includes its leading whitespace, and text is only split where the raw bytes guarantee that the
tokenizer would split too. Any remaining splits are left to the library, so the ids always match its output.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wickwork.llm import batches

MAX_CACHED_WORDS = 1_000_000
# A cache is also full once its words and results exceed this many bytes per entry of capacity.
_BYTES_PER_WORD = 64

# The two pre-tokenizers with known split rules: lowercased words with whitespace removed, and plain byte-level.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

_LATIN_WORD = "^[ \t-\r]*[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = np.array(
    [byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 0xFF + _UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")


def read_tokenizer(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file on the driver. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


class WordCache:
    """Memoizes a vectorized function of words. When full, it evicts all words except those in the latest lookup."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the results for ``words``, which must be distinct, computing any cache misses."""
        input_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        results = self._results.take(cache_indices[:-1])
        if (
            max(
                len(self._words),
                (self._words.nbytes + self._results.nbytes) // _BYTES_PER_WORD,
            )
            > self._capacity
        ):
            self._words, self._results = words, results
            batches.release_memory()
        return results


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte set in ``split_mask``. Return the dictionary-encoded parts and per-text offsets."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    return batches.binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def concat_token_ids(
    words: pa.DictionaryArray, offsets: np.ndarray, cache: WordCache
) -> pa.Array:
    """Build each text's token ids by concatenating the cached ids of its words."""
    ids = cache.get(words.dictionary).take(words.indices)
    return batches.list_array(ids.values, ids.offsets.to_numpy()[offsets])


class PreTokenizer:
    """Applies a ``tokenizers`` definition without adding special tokens, truncating or padding.

    If the pre-tokenizer is not recognized, texts are left unsplit: results are the same, but caching is ineffective.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        normalizer = config.get("normalizer") or {}
        pre_tokenizer = config.get("pre_tokenizer") or {}
        steps = (normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers"))
        self._lower_words = steps == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)
        self._specials = [token["content"] for token in config["added_tokens"]]
        is_known = self._lower_words or (
            not normalizer and pre_tokenizer == _BYTE_LEVEL
        )
        self._cuttable = is_known and not (
            normalizer and any(token["normalized"] for token in config["added_tokens"])
        )
        self._lower_words &= self._cuttable and not any(
            special.strip().isalpha() for special in self._specials
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts and the per-text offsets into them. Null is treated as empty text."""
        data, offsets = batches.bytes_of(texts)
        split_mask = np.zeros(len(data), bool)
        if self._cuttable:
            is_letter = batches.between(data | 0x20, "a", "z")
            is_space = batches.is_ascii_whitespace(data)
            # Characters with these UTF-8 lead bytes are never whitespace.
            is_non_space = batches.between(data, "!", "~")
            is_non_space[1:] |= batches.between(data[:-1], "\xc3", "\xdf")
            is_non_space[2:] |= batches.between(data[:-2], "\xe4", "\xef") | (
                data[:-2] == 0xE0
            )
            split_mask[1:] = (is_non_space[:-1] & is_space[1:]) | (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            )
            raw = data.tobytes()
            for special in self._specials:
                for match in re.finditer(re.escape(special.encode()) + rb"\s*", raw):
                    split_mask[match.start() : match.end() + 1] = False
        return split_and_dictionary_encode(data, offsets, split_mask)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token."""
        texts = words.cast(pa.string())
        fast_path = (
            pc.match_substring_regex(texts, _LATIN_WORD).to_numpy(zero_copy_only=False)
            & self._lower_words
        )
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.filter(~fast_path).to_pylist()
        )
        fallback_ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        )
        all_ids = pa.concat_arrays([self._merge(texts.filter(fast_path)), fallback_ids])
        return all_ids.take(
            np.where(
                fast_path, fast_path.cumsum(), fast_path.sum() + (~fast_path).cumsum()
            )
            - 1
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain Latin words directly with the BPE model; they only need lowercasing and byte-level mapping."""
        lowered = pc.utf8_lower(pc.ascii_ltrim_whitespace(words)).dictionary_encode()
        data, offsets = batches.bytes_of(lowered.dictionary)
        mapped = (
            np.insert(_BYTE_TO_UNICODE[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split(" ")[:-1]
        )
        tokens = list(map(self.tokenizer.model.tokenize, mapped))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        return batches.list_array(
            ids, batches.lengths_to_offsets(np.fromiter(map(len, tokens), int))
        ).take(lowered.indices)


class CachedEncoder:
    """Encodes texts to lists of token ids, caching the ids of each pre-token."""

    def __init__(self, definition: bytes) -> None:
        self._pre_tokenizer = PreTokenizer(definition)
        self._cache = WordCache(self._pre_tokenizer.encode)

    def encode(self, texts: pa.Array) -> pa.Array:
        return concat_token_ids(*self._pre_tokenizer.split(texts), self._cache)
