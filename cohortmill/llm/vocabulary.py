"""Load the vocabulary from a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values for model types and piece types in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by id, and its tokenization settings."""

    model_bytes: bytes
    model_type: int
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    adds_prefix: bool
    rewrites_text: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a local model file. Its content is serialized with the tasks that use it."""
        content = Path(path).read_bytes()
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in _iter_protobuf_fields(content)
            if number == 1
        ]
        sections = dict(_iter_protobuf_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(sections.get(n, b""))) for n in (2, 3, 5)
        )
        charsmap = normalizer.get(2) or denormalizer.get(2)
        collapses_spaces = normalizer.get(4, True)
        escapes_spaces = normalizer.get(5, True)
        space_as_suffix = trainer.get(24, False)
        return cls(
            model_bytes=content,
            model_type=trainer.get(3, UNIGRAM),
            pieces=[entry[1].decode() for entry in entries],
            scores=np.frombuffer(
                b"".join(entry.get(2, bytes(4)) for entry in entries), "<f4"
            ),
            kinds=np.array([entry.get(3, NORMAL) for entry in entries]),
            adds_prefix=bool(normalizer.get(3, True)),
            rewrites_text=any(
                (charsmap, collapses_spaces, not escapes_spaces, space_as_suffix)
            ),
            unknown_surface=trainer.get(
                44, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
        )

    def surfaces(self) -> dict[str, int]:
        """Map the surface text of each normal piece to its id."""
        ids = np.flatnonzero(self.kinds == NORMAL).tolist()
        return {
            self.pieces[piece_id].replace(SPACE_MARK, " "): piece_id for piece_id in ids
        }

    @property
    def byte_ids(self) -> np.ndarray:
        """The piece id of each byte value. Empty if the model has no byte fallback."""
        ids = np.flatnonzero(self.kinds == BYTE).tolist()
        return np.array(sorted(ids, key=self.pieces.__getitem__), np.int32)

    @property
    def unknown_id(self) -> int:
        """The id of the unknown piece, used for out-of-vocabulary text."""
        return int(np.argmax(self.kinds == UNKNOWN))

    @property
    def end_id(self) -> int:
        """The EOS id, which marks the end of a document."""
        return self.pieces.index("</s>")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
