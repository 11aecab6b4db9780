"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Whether a merge is dropped depends only on the seed, the document id, the position in the text and
the piece. Different seeds therefore give different segmentations, while task retries are
deterministic on any machine and with any partitioning. Neither encoding nor decoding shuffles.
"""

from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starloom.llm.arrays import sizes_to_offsets, segment_indices
from starloom.llm.merge_agenda import PairTable, merge_symbols
from starloom.llm.tasks import Columns, with_computed_columns
from starloom.llm.texts import Texts, list_array, list_sizes

# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_PIECE_TYPE = ModelProto.SentencePiece
_BYTES_PER_BATCH = 2**18


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each full `text` into an `ids` column, dropping merges with probability `dropout`.

    `model_file` must be a SentencePiece BPE model with byte fallback and no normalisation.
    Without dropout the ids match SentencePiece, with one exception: a literal U+2581, which
    SentencePiece would turn into a space, is encoded as byte pieces so that every text round-trips.

    Null text gives null ids, and empty text gives an empty array. Invalid UTF-8 is read as U+FFFD.
    Rows with the same `doc_id` (including null) and the same text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    dropout_key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("string"))
    encode_batch = partial(_encode, model, dropout)
    input_cols = [F.make_valid_utf8("text"), dropout_key]
    return with_computed_columns(
        docs, encode_batch, input_cols, "ids array<int>", _BYTES_PER_BATCH
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    A null array gives null. Control pieces decode to the empty string. Unknown or null elements
    and invalid UTF-8 become U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    return with_computed_columns(
        df, partial(_decode, model), ["ids"], "decoded string", _BYTES_PER_BATCH
    )


class PieceModel:
    """Vocabulary and merge lookup tables for a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        model = ModelProto.FromString(Path(model_file).read_bytes())
        _require_lossless(model)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._spellings = pa.array(
            map(_piece_to_bytes, model.pieces), pa.large_binary()
        )
        self._unknown = model.trainer_spec.unk_id
        self._byte_ids = np.zeros(256, np.int32)
        vocab, scores = {}, {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == _PIECE_TYPE.NORMAL:
                vocab[_piece_to_bytes(entry).decode()], scores[piece_id] = (
                    piece_id,
                    entry.score,
                )
            elif entry.type == _PIECE_TYPE.BYTE:
                self._byte_ids[_piece_to_bytes(entry)[0]] = piece_id
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, self._unknown, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): (
                ranks[scores[piece_id]],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        bigrams = {
            (vocab[left], vocab[right])
            for piece in vocab
            for left, right in pairwise(piece)
        }
        self._pairs = PairTable(merges, bigrams)

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of piece ids, using `keys` to seed its merge dropout."""
        texts = [text and self._prefix + text for text in texts]
        offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        char_ids = self._character_ids.take(code_points, mode="clip")
        symbols = merge_symbols(self._pairs, char_ids, offsets, keys, dropout)
        positions = np.flatnonzero(symbols >= 0)
        ids = symbols[positions].astype(np.int32)
        offsets = np.searchsorted(positions, offsets)
        if len(unknown_idx := np.flatnonzero(ids == self._unknown)):
            unknown_code_points = code_points[positions[unknown_idx]]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown_idx] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
            ids = ids[segment_indices(sizes)[0]]
            offsets = sizes_to_offsets(sizes)[offsets]
            fallback_bytes = unknown_code_points.tobytes().decode("utf-32-le").encode()
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return list_array(offsets, ids)

    def decode(self, lists: pa.Array) -> list[str]:
        """Decode each list of piece ids into text."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        pieces = Texts.of(self._spellings.take(ids))
        raw = pieces.data.tobytes()
        offsets = pieces.offsets[sizes_to_offsets(list_sizes(lists))]
        texts = (
            raw[start:stop].decode(errors="replace")
            for start, stop in pairwise(offsets)
        )
        return [text.removeprefix(self._prefix) for text in texts]


def _piece_to_bytes(entry: ModelProto.SentencePiece) -> bytes:
    if entry.type == _PIECE_TYPE.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    if entry.type == _PIECE_TYPE.NORMAL:
        return entry.piece.replace(SPACE_MARK, " ").encode()
    return (
        b""
        if entry.type == _PIECE_TYPE.CONTROL
        else "\N{REPLACEMENT CHARACTER}".encode()
    )


def _require_lossless(model: ModelProto) -> None:
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type != TrainerSpec.BPE
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(
            entry.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "only plain BPE models with byte fallback and no normalisation are supported"
        )


def _encode(
    model: Broadcast, dropout: float, texts: pa.Array, keys: pa.Array
) -> Columns:
    ids = model.value.encode(texts.fill_null("").to_pylist(), keys.to_numpy(), dropout)
    return {"ids": _propagate_nulls(texts, ids)}


def _decode(model: Broadcast, lists: pa.Array) -> Columns:
    return {
        "decoded": _propagate_nulls(
            lists, pa.array(model.value.decode(lists), pa.string())
        )
    }


def _propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    if not source.null_count:
        return values
    null_mask = source.is_null().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.arange(len(values)), mask=null_mask))
