"""Byte-level BPE encoding of text chunks, producing the same ids as the ``tokenizers`` library.

Such a tokenizer never merges a word with the following space, so each distinct word is encoded once
and cached for later chunks. Short words in Latin, Greek or Cyrillic script take a fast path through
``tiktoken``, which applies the same merges several times faster. Everything else falls back to
``tokenizers``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ledgerflow.llm.common.arrays import (
    binary_array,
    get_binary_buffers,
    factorize,
    gather_spans,
    lengths_to_offsets,
    hash_spans,
)
from ledgerflow.llm.common.texts import TextChunk

# Regex that the byte-level pre-tokenizer uses to split text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches words whose character classes are stable across recent Unicode versions.
PLAIN_WORD = r"^ [\t\n\r\x20-\x7E\x{A1}-\x{4FF}]{0,200}[\x21-\x7E\x{A1}-\x{4FF}]$"
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The cache is cleared once its words and token ids exceed this size.
MEMORY_BYTES = 48 << 20
MEMORY_SLOTS = 1 << 22

_WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITE_SPACE]
)


class _WordCache:
    """Direct-mapped cache: the token ids of word ``n`` are ``ids[offsets[n]:offsets[n + 1]]``.

    A word hashes to a slot holding the index of the last word stored there. Lookups compare the two
    words, so a word evicted by a collision is simply re-encoded. Word 0 is the empty string.
    """

    def __init__(self) -> None:
        self.slots = np.zeros(MEMORY_SLOTS, np.int32)
        self.words = pa.array([b""], pa.large_binary())
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(2, np.int64)

    @property
    def nbytes(self) -> int:
        return self.words.nbytes + self.ids.nbytes + self.offsets.nbytes

    def numbers(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        data, bounds = get_binary_buffers(words)
        slots = (hash_spans(data, bounds[:-1], bounds[1:]) % len(self.slots)).view(
            np.int64
        )
        indices = self.slots[slots]
        is_miss = pc.not_equal(self.words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        ids, counts = encode(new_words.cast(pa.large_string()))

        indices[is_miss] = len(self.words) + np.arange(len(new_words))
        self.offsets = np.concatenate([self.offsets, len(self.ids) + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, new_words])
        self.slots[slots[is_miss]] = indices[is_miss]
        return indices


class ByteBpe:
    """Encoder for the tokenizer with the given JSON ``definition``. Adds no special tokens."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_plain_byte_level(config)
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
        self.definition = definition
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.ranks = {
            token.translate(to_latin1).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self.added_tokens
        }
        self.token_bytes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.token_bytes[list(self.ranks.values())] = list(map(len, self.ranks))
        self._memory: _WordCache | None = None

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        before_spaces = np.flatnonzero(chunk.data[1:] == 0x20)
        is_boundary = np.zeros(len(chunk.data) + 1, bool)
        is_boundary[
            before_spaces[~_MAY_END_WHITE_SPACE[chunk.data[before_spaces]]] + 1
        ] = True
        is_boundary[chunk.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        codes, words = factorize(binary_array(chunk.data, bounds))

        if self._memory is None or self._memory.nbytes > MEMORY_BYTES:
            self._memory = _WordCache()
        cache_indices = self._memory.numbers(words, self._encode_words)
        starts = self._memory.offsets[cache_indices]
        counts = (self._memory.offsets[cache_indices + 1] - starts)[codes]
        ids = gather_spans(self._memory.ids, starts[codes], counts)
        return ids, lengths_to_offsets(counts)[np.searchsorted(bounds, chunk.offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        for token in self.added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        starts, counts = np.zeros((2, len(words)), np.int64)
        plain_ids, counts[is_plain] = self._encode_plain(words.filter(is_plain))
        fallback_ids, counts[~is_plain] = self._encode_any(words.filter(~is_plain))
        starts[is_plain] = lengths_to_offsets(counts[is_plain])[:-1]
        starts[~is_plain] = lengths_to_offsets(counts[~is_plain])[:-1] + len(plain_ids)
        return (
            gather_spans(np.concatenate([plain_ids, fallback_ids]), starts, counts),
            counts,
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, which is safe as each has a leading but no trailing space."""
        data, offsets = get_binary_buffers(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, list[int]]:
        encoded = [
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids, np.uint32
            )
            for word in words.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), list(
            map(len, encoded)
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


def _require_plain_byte_level(config: dict) -> None:
    """Raise ``ValueError`` if encoding word by word, or by rank, could change the token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or "merges" not in model:
        raise ValueError("the tokenizer is not a byte-level BPE")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unsupported = {
        "a normalizer": config["normalizer"],
        "truncation or padding": config["truncation"] or config["padding"],
        "a prefix space": pre_tokenizer["add_prefix_space"],
        "no split pattern": not pre_tokenizer.get("use_regex", True),
        "dropout": model.get("dropout"),
        "ids out of merge order": merge_ids != sorted(merge_ids),
        "added tokens that take in spaces": any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"the tokenizer has {', '.join(violations)}, which is not supported"
        )
