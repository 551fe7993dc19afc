"""Array-backed SentencePiece vocabulary, with a trie for matching and piece bytes for decoding."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.common.arrays import (
    CACHE_ITEMS,
    binary_array,
    lengths_to_offsets,
    iter_batch_slices,
)

# SentencePiece's whitespace marker and the decoded text of its unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# UTF-8 character length by leading byte; 1 for a continuation byte.
_CHAR_BYTES = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Start positions in a text, and the id of the piece matched at each.
Matches = tuple[np.ndarray, np.ndarray]


class PieceVocabulary:
    """Vocabulary of a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities. A BPE model has no probabilities and numbers its
    pieces in merge order, most frequent first, so they are assigned a Zipf distribution by rank.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.vocab_size())
        self.id_type = np.dtype("<u2" if len(piece_ids) <= 1 << 16 else "<u4")
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_pieces.tolist())):
            raise ValueError("the model has no byte fallback")
        special_piece_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_piece_checks)
        }
        # For each pair of bytes, whether they are adjacent in any piece.
        self.adjacent = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces.values() for pair in pairwise(piece)}:
            self.adjacent[pair] = True

        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if (scores == np.round(scores)).all():
            scores[list(pieces)] = -np.log(np.arange(1, len(pieces) + 1))
            scores -= np.logaddexp.reduce(scores[list(pieces)])
        # Byte fallback is used only where nothing else matches, so its score cancels out.
        scores[self.byte_pieces] = 0
        self.log_probabilities = scores

        bytes_by_id = pieces | {
            piece_id: bytes([n]) for n, piece_id in enumerate(self.byte_pieces)
        }
        bytes_by_id[processor.unk_id()] = UNKNOWN_TEXT.encode()
        piece_bytes = [bytes_by_id.get(piece_id, b"") for piece_id in piece_ids]
        self.lengths = np.array(list(map(len, piece_bytes)))
        self._spellings = np.frombuffer(b"".join(piece_bytes), np.uint8)
        self._starts = lengths_to_offsets(self.lengths)
        adds_prefix_space = self.normalised("a").startswith(b" ")
        self._has_added_space = [
            adds_prefix_space and pieces.get(n, b"")[:1] == b" " for n in piece_ids
        ]
        self._trie = _Trie(pieces)

    def normalised(self, text: str) -> bytes:
        """Apply the model's normalization and return UTF-8 bytes with plain spaces."""
        return self.processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> Iterator[Matches]:
        """Yield positions in ``data`` and the pieces that match there, shortest first.

        ``max_lengths`` limits the match length in bytes at each position. Characters without a
        piece of their own fall back to byte pieces.
        """
        trie_matches = list(self._trie.matches(data, max_lengths))
        has_char_piece = np.zeros(len(data), bool)
        for length, (starts, _) in enumerate(trie_matches[:4], 1):
            has_char_piece[starts[_CHAR_BYTES[data[starts]] == length]] = True
        yield np.flatnonzero(~has_char_piece), self.byte_pieces[data[~has_char_piece]]
        yield from trie_matches

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.lengths):
            in_vocabulary = (ids >= 0) & (ids < len(self.lengths))
            ids = np.where(in_vocabulary, ids, self.processor.unk_id())
        texts = []
        for batch in iter_batch_slices(np.diff(offsets), CACHE_ITEMS // 2):
            bounds = offsets[batch.start : batch.stop + 1]
            texts += self._spell(ids[bounds[0] : bounds[-1]], bounds - bounds[0])
        return texts

    def _spell(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        lengths = self.lengths.take(ids)
        positions = lengths_to_offsets(lengths)
        # The index into the byte buffer increments by one, except where it jumps to the next piece.
        index_deltas = np.ones(positions[-1] + 1, np.int64)
        shifts = self._starts.take(ids) - positions[:-1]
        np.add.at(index_deltas, positions[:-1], np.diff(shifts, prepend=1))
        data = self._spellings.take(index_deltas[:-1].cumsum())
        first_nonempty = (
            np.searchsorted(positions, positions[offsets[:-1]], "right") - 1
        )
        for raw, first in zip(
            binary_array(data, positions[offsets]).to_pylist(), first_nonempty
        ):
            raw = raw[1:] if raw and self._has_added_space[ids[first]] else raw
            try:
                yield raw.decode()
            except UnicodeDecodeError:
                yield _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


class _Trie:
    """Double-array trie where ``child = base[node] + byte`` exists if ``parent[child] == node``."""

    def __init__(self, pieces: Mapping[int, bytes]) -> None:
        transitions = defaultdict(set)
        for piece in pieces.values():
            for length, byte in enumerate(piece):
                transitions[piece[:length]].add(byte)
        # Pad the arrays so that base + byte is always in bounds.
        size = 512 + sum(
            max(labels) - min(labels) + 1 for labels in transitions.values()
        )
        self.base = np.zeros(size, np.int32)
        self.parent, self.piece = np.full((2, size), -1, np.int32)
        nodes, next_slot = {b"": 0}, 256
        for prefix, labels in transitions.items():
            base = self.base[nodes[prefix]] = next_slot - min(labels)
            for byte in labels:
                nodes[prefix + bytes([byte])] = base + byte
                self.parent[base + byte] = nodes[prefix]
            next_slot = base + max(labels) + 1
        self.piece[[nodes[piece] for piece in pieces.values()]] = list(pieces)

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> Iterator[Matches]:
        """Yield the match positions and piece ids for each piece length, starting at 1."""
        starts = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            child = self.base[node].astype(np.int64) + data[starts + depth]
            has_child = self.parent[child] == node
            piece = self.piece[child]
            matched = np.flatnonzero(has_child & (piece >= 0))
            yield starts[matched], piece[matched]
            depth += 1
            active = np.flatnonzero(has_child & (max_lengths[starts] > depth))
            starts, node = starts[active], child[active]
