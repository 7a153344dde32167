"""Reading a SentencePiece model file, and rebuilding it from parts of the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    """SentencePiece model types that perform subword tokenization."""

    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the model."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings from a model file that are needed to encode and decode text."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a serialized model. Field numbers and defaults follow its protobuf schema."""
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in _iter_proto_fields(serialized)
            if field_number == 1
        ]
        model_fields = dict(_iter_proto_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_proto_fields(model_fields.get(field_number, b"")))
            for field_number in (2, 3)
        )
        if trainer_spec.get(24, False) or not normalizer_spec.get(5, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        return cls(
            pieces=[
                Piece(e[1].decode(), e.get(2, 0.0), PieceType(e.get(3, 1)))
                for e in entries
            ],
            algorithm=Algorithm(trainer_spec.get(3, 1)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer for whole texts, or return None if the model does not normalize."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that already has its dummy prefix."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return tokenizer

    def splits_at_words(self) -> bool:
        """Return whether the space marker is a piece and no piece crosses the end of a word."""
        vocab = {piece.text for piece in self.pieces}
        return SPACE_MARKER in vocab and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in vocab
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self.unknown_surface
            case PieceType.BYTE:
                return bytes([int(piece.text[1:-1], 16)])
        return piece.text.replace(SPACE_MARKER, " ").encode()

    @property
    def unknown_id(self) -> int:
        """The token id used for out-of-vocabulary text."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Input that literally matches a byte or control piece is tokenized as ordinary text. Byte
        # pieces must keep their names, so they get a score too low to be selected. The other special
        # pieces get a leading space, which pre-tokenized text never contains.
        penalty_score = 8 * min(piece.score for piece in self.pieces) - 100

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                return piece.text, piece.score
            return (
                piece.text if piece.kind == PieceType.BYTE else f" {piece.text}"
            ), penalty_score

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        # Merges are ranked by descending score. Ties go to the leftmost pair, which in a run of
        # space markers is the pair with the longest left part.
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in merges],
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for a message's varint, float and length-delimited fields."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    def read_bytes(length: int) -> bytes:
        nonlocal offset
        offset += length
        if offset > len(message):
            raise ValueError("not a SentencePiece model: a field is cut off")
        return message[offset - length : offset]

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            yield field_number, read_bytes(read_varint())
        elif wire_type == 5:
            yield field_number, struct.unpack("<f", read_bytes(4))[0]
        else:
            raise ValueError(f"not a SentencePiece model: wire type {wire_type}")
