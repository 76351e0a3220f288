"""SentencePiece encoding and decoding of text columns, without a shuffle."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletscore.llm.lattice import LATTICE_BATCH_BYTES, broadcast_lattice
from walletscore.llm.piece_model import PieceModel
from walletscore.llm.ragged import Ragged
from walletscore.llm.workers import apply_batched_udf, cache_per_worker, sanitize_text


def encode_pieces(
    documents: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add a column of token ids matching the SentencePiece library's encoding of each full text, without BOS or EOS.

    A null or empty text yields an empty array. Rows are encoded independently. An existing output column is replaced.
    """
    get_lattice = broadcast_lattice(documents.sparkSession, model)

    def encode(texts: pa.Array) -> pa.Array:
        return get_lattice().encode(texts).to_lists()

    encoded = apply_batched_udf(
        encode, "array<int>", sanitize_text(text), batch_bytes=LATTICE_BATCH_BYTES
    )
    return documents.withColumn(ids, encoded)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode token ids into a text column. Inverse of ``encode_pieces``, except that U+2581 becomes a space.

    Control ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array yields an empty string.
    The result is null if any id is null or out of vocabulary. An existing output column is replaced.
    """
    get_decoder = cache_per_worker(df.sparkSession, partial(_Decoder, model))
    return df.withColumn(
        text,
        apply_batched_udf(
            lambda id_lists: get_decoder().decode(id_lists), "string", col(ids)
        ),
    )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._opens_word = np.zeros(len(model.surfaces), np.int64)
        self._opens_word[
            [
                piece_id
                for piece, piece_id in model.pieces.items()
                if piece.startswith(" ")
            ]
        ] = 1

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = Ragged.of_lists(id_lists, missing=-1)
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        visible_ids = ids.where(in_vocab & self._is_visible[ids.values * in_vocab])
        data = Ragged.of_bytes(self._surfaces.take(visible_ids.values))
        starts = data.offsets[visible_ids.starts]
        ends = data.offsets[visible_ids.offsets[1:]]
        # Strip the leading space added during encoding.
        non_empty = visible_ids.lengths > 0
        starts[non_empty] += self._opens_word[
            visible_ids.values[visible_ids.starts[non_empty]]
        ]
        texts = [
            str(data.values[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.array(texts, pa.string(), mask=ids.sums(~in_vocab) > 0)
