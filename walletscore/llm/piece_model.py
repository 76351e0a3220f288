"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# SentencePiece escapes spaces with this character and treats the two as equivalent on input.
SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` maps each normal piece's text, with spaces unescaped, to its id.

    ``scores`` and ``surfaces`` (the decoded bytes) are indexed by token id, and ``byte_ids`` by byte value.
    A BPE model's scores rank its merges; a unigram model's are log probabilities.
    """

    pieces: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a lossless model: one with byte fallback, whose only normalisation is a leading space."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [dict(_fields(entry)) for field, entry in fields if field == _PIECES]
        texts = [
            entry[_PIECE_TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries
        ]
        kinds = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "has no byte fallback": kinds.count(_BYTE) != 256,
            "has user-defined or unused pieces": not set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "normalises text": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "adds no leading space": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ADD_LEADING_SPACE, True),
        }
        if errors := [error for error, failed in unsupported.items() if failed]:
            raise ValueError(f"The model {path} {' and '.join(errors)}")

        surfaces = [
            _surface_bytes(text, kind) for text, kind in zip(texts, kinds, strict=True)
        ]
        return cls(
            pieces={text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL},
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            surfaces=surfaces,
            byte_ids=sorted(
                (i for i, kind in enumerate(kinds) if kind == _BYTE),
                key=surfaces.__getitem__,
            ),
            is_bpe=model_type == _BPE,
        )


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
