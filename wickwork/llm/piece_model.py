"""Parse a SentencePiece model into lookup tables for encoding and decoding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
from sentencepiece import SentencePieceProcessor

from wickwork.llm import batches

SPACE = "▁"
NO_PIECE = -1

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES = 3, 4
_UNKNOWN_PENALTY = 10.0


def read_model(model: bytes) -> SimpleNamespace:
    """Build the lookup tables for a unigram or BPE model. Raise ``ValueError`` if it cannot encode word by word.

    ``keys`` holds the sorted hashes of all piece prefixes, and ``key_pieces`` the id of the piece that each prefix
    equals, or ``NO_PIECE``. ``key_pieces`` and the score-sized arrays end with a sentinel entry for "no match".
    ``bonds`` holds the sorted character bigrams that occur in any piece, each packed as ``left << 32 | right``.
    """
    processor = SentencePieceProcessor(model_proto=model)
    fields = list(_fields(model))
    types = [
        dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
        for field, value in fields
        if field == _PIECES
    ]
    trainer, normalizer = (
        dict(_fields(b"".join(value for field, value in fields if field == spec)))
        for spec in (_TRAINER, _NORMALIZER)
    )
    pieces = processor.id_to_piece(list(range(len(types))))
    vocab = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if types[piece_id] == _NORMAL
    }
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
        raise ValueError(
            "only unigram and BPE models without user-defined or unused pieces are supported"
        )
    if any(SPACE in piece.lstrip(SPACE) for piece in vocab) or not vocab.keys() >= set(
        SPACE + "".join(vocab)
    ):
        raise ValueError(
            "pieces must not span words, and each of their characters must be a piece itself"
        )

    prefix_hashes = {
        piece: [*accumulate((ord(char) + 1 for char in piece), _extend_hash)]
        for piece in vocab
    }
    id_by_key = {key: NO_PIECE for keys in prefix_hashes.values() for key in keys}
    id_by_key |= {
        prefix_hashes[piece][-1]: piece_id for piece, piece_id in vocab.items()
    }
    keys = sorted(id_by_key)
    scores = np.array(
        [*processor.get_score(list(range(len(types)))), -math.inf], np.float32
    )
    scores[processor.unk_id()] = scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
    byte_ids = {
        int(piece[1:-1], 16): piece_id
        for piece_id, piece in enumerate(pieces)
        if processor.is_byte(piece_id)
    }
    surfaces = {
        piece_id: piece.replace(SPACE, " ").encode()
        for piece, piece_id in vocab.items()
    }
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    return SimpleNamespace(
        keys=np.array(keys, np.uint64),
        key_pieces=np.array([*map(id_by_key.get, keys), NO_PIECE], np.int32),
        bonds=np.array(
            sorted(
                {
                    ord(left) << 32 | ord(right)
                    for piece in vocab
                    for left, right in pairwise(piece)
                }
            )
        ),
        scores=scores,
        unknown=processor.unk_id(),
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        ),
        cuts_lines=bool(byte_ids)
        and not any("\n" in piece for piece in vocab if len(piece) > 1),
        surfaces=[surfaces.get(piece_id, b"") for piece_id in range(len(types))],
        opens_word=np.array(
            [piece in vocab and piece.startswith(SPACE) for piece in pieces]
        ),
        adds_first_space=normalizer.get(_ADD_DUMMY_PREFIX, True),
        trims_spaces=normalizer.get(_REMOVE_EXTRA_WHITESPACES, True),
        merges=(
            _build_merge_tables(vocab, scores.tolist(), prefix_hashes)
            if model_type == _BPE
            else None
        ),
    )


def _extend_hash(key: int, code: int) -> int:
    return (key * int(batches.GOLDEN) + code) % 2**64


def _build_merge_tables(
    vocab: dict[str, int], scores: list[float], prefix_hashes: dict[str, list[int]]
) -> SimpleNamespace:
    """Precompute the sequence of BPE merges that builds each piece from its characters.

    Indexed by piece id and merge step, ``scores`` holds the score of the next merge, and ``firsts`` and ``lasts`` the
    ids of the first and last symbol before that merge. ``reachable`` is false for a piece whose characters merge into
    a different segmentation.
    """
    shape = (len(scores), max(map(len, vocab)))
    tables = SimpleNamespace(
        scores=np.full(shape, -math.inf, np.float32),
        firsts=np.full(shape, NO_PIECE, np.int32),
        lasts=np.full(shape, NO_PIECE, np.int32),
        reachable=np.zeros(len(scores), bool),
        keys=np.zeros(len(scores), np.uint64),
        shifts=np.zeros(len(scores), np.uint64),
    )
    score_by_piece = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
    for piece, piece_id in vocab.items():
        symbols = list(piece)
        for step in range(len(piece)):
            tables.firsts[piece_id, step], tables.lasts[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            pair_scores = [
                score_by_piece.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            tables.scores[piece_id, step] = best_score = max(
                pair_scores, default=-math.inf
            )
            if best_score == -math.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        tables.reachable[piece_id] = len(symbols) == 1
        tables.keys[piece_id], tables.shifts[piece_id] = prefix_hashes[piece][-1], pow(
            int(batches.GOLDEN), len(piece), 2**64
        )
    return tables


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's ``(field number, value)`` pairs; the library exposes no model type or settings."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            position += size
            yield field, message[position - size : position]
