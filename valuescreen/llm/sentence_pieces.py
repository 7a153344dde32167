"""SentencePiece encoding and decoding using the tokenizers library. No shuffle is required.

The model file is read on the driver and broadcast, so executors do not need a local copy.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from valuescreen.llm.arrays import (
    flatten_list_array,
    to_list_array,
    counts_to_offsets,
    reduce_rows,
)
from valuescreen.llm.frames import text_as_valid_utf8, with_computed_columns
from valuescreen.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from valuescreen.llm.words import to_binary_array, to_flat_bytes

MAX_MODEL_BYTES = 64 << 20

# A converted model must match the sentencepiece library on these texts before it is used.
PARITY_TEST_TEXTS = (
    "",
    "Plain words, then 1,234.50 in figures.",
    "  two spaces before,   three within and one after ",
    "\ttabs\tand\r\nline breaks\n",
    "Größe, déjà vu, mañana, 東京, Москва, \U0001f642",
    "<s> </s> <unk> <0x41> are text here",
    "a" + " " * 37 + "b",
)

_SLICE_BYTES = 8 << 20
_BATCH_WORDS = 1 << 12
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays. Inputs must not contain nulls."""

    def __init__(self, serialized: bytes):
        self._model = model = PieceModel.parse(serialized)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._by_word = model.splits_at_words()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._surfaces = pa.array(map(model.surface, model.pieces), pa.binary())
        self._silent = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._marked = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. Each distinct word is encoded once, in multithreaded batches."""
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        if self._model.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = to_flat_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_each(words.dictionary.cast(pa.string())).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(offsets)), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token id lists to text. Out-of-vocabulary ids decode as the unknown piece."""
        ids, offsets = flatten_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_vocab, ids, self._model.unknown_id).astype(
            np.int32, copy=False
        )
        if (is_control := self._silent[ids]).any():
            ids = ids[~is_control]
            offsets = counts_to_offsets(reduce_rows(np.add, 1 - is_control, offsets))
        data = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), pa.scalar(b"")
        )
        if self._model.add_dummy_prefix or self._model.remove_extra_spaces:
            has_prefix = offsets[:-1] < offsets[1:]
            has_prefix[has_prefix] = self._marked[ids[offsets[:-1][has_prefix]]]
            data = pc.if_else(
                has_prefix, pc.binary_replace_slice(data, 0, 1, b""), data
            )
        try:
            return data.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (raw.decode(errors="surrogateescape") for raw in data.to_pylist())
            return pa.array(
                (text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts),
                pa.string(),
            )

    def agrees(
        self, texts: pa.Array, id_lists: pa.ListArray | None = None
    ) -> list[bool]:
        """Check each text's token ids against the sentencepiece library's for the whole text.

        If ``id_lists`` is omitted, the ids are computed with ``encode``.
        """
        encoded = zip(
            texts.to_pylist(), self.encode(texts) if id_lists is None else id_lists
        )
        return [
            self._original.encode(text) == ids.values.to_pylist()
            for text, ids in encoded
        ]

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _BATCH_WORDS):
            batch = (
                words[start : start + _BATCH_WORDS]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)


def default_model_path() -> Path:
    """Return the path of the 32,000-piece model under the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    docs_df: DataFrame,
    model_path: str | Path,
    num_threads: int = 2,
    verify: bool = False,
) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode back to the input text. Each task uses ``num_threads``
    threads. No BOS or EOS token is added, and special token literals are treated as ordinary text.
    Null text is treated as empty and has no tokens. Each row is encoded in full and independently,
    so duplicate rows get identical results. With ``verify``, the ``parity`` column described in
    ``verify_parity`` is added for every row in the same pass.
    """
    broadcast_model = _broadcast_model(docs_df, model_path)

    def encode_texts(texts: pa.Array):
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(num_threads)
        )
        codec = _load_codec(broadcast_model.value)
        ids = codec.encode(texts)
        round_trip = pc.equal(codec.decode(ids), texts)
        encoded = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": round_trip,
        }
        return encoded | {"parity": codec.agrees(texts, ids)} if verify else encoded

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    if verify:
        schema += ", parity boolean"
    return with_computed_columns(
        docs_df, [text_as_valid_utf8()], encode_texts, schema, _SLICE_BYTES
    )


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_model = _broadcast_model(df, model_path)

    def decode_ids(ids: pa.Array):
        return {"decoded": _load_codec(broadcast_model.value).decode(ids)}

    return with_computed_columns(df, [F.col("token_ids")], decode_ids, "decoded string")


def verify_parity(docs_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Add a ``parity`` column, true where ``encode_pieces`` matches the sentencepiece library."""
    broadcast_model = _broadcast_model(docs_df, model_path)

    def compare_encoders(texts: pa.Array):
        return {"parity": _load_codec(broadcast_model.value).agrees(texts)}

    return with_computed_columns(
        docs_df, [text_as_valid_utf8()], compare_encoders, "parity boolean"
    )


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast:
    if Path(model_path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be a SentencePiece model")
    serialized = Path(model_path).read_bytes()
    for text, matches in zip(
        PARITY_TEST_TEXTS, _load_codec(serialized).agrees(pa.array(PARITY_TEST_TEXTS))
    ):
        if not matches:
            raise ValueError(
                f"{model_path} cannot be rebuilt exactly: ids differ for {text!r}"
            )
    return df.sparkSession.sparkContext.broadcast(serialized)


@lru_cache(maxsize=2)
def _load_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(serialized)
