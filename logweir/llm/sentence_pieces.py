"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

A chunk is a run of whitespace markers plus the following word. If no piece in the model has a marker after
another character, no piece crosses a chunk boundary, so a text's ids are the concatenated ids of its chunks.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweir.llm.arrays import ArrowColumn, split_texts, flatten_bytes, flatten_lists
from logweir.llm.parts import BLOCK_BYTES, Columns
from logweir.llm.word_blocks import encode_by_chunks

WORD_BOUNDARY_MARKER = "▁"

_CHUNKS_PER_CALL = 20_000

# Protobuf fields appended to a model to override its normalizer (field 3) for already normalized text.
# They disable the character map (2), the dummy prefix (3) and whitespace removal (4).
_IDENTITY_NORMALIZER_SPEC = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


class PieceTokenizer:
    """A SentencePiece tokenizer. The fixed-size model file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = map(processor.id_to_piece, range(len(processor)))
        self.pieces_cross_markers = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self,
        docs: DataFrame,
        with_decoded: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for every row, exactly matching SentencePiece's encoding of the full ``text``.

        No BOS or EOS ids are added. Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD.
        Rows with a null or duplicate ``doc_id`` are processed normally; other columns are ignored.
        If the model's pieces can cross markers, each text is encoded as a single chunk.

        ``with_decoded`` adds a ``decoded`` column equivalent to ``decode``, computed in the same worker as the ids.
        """
        model = self._model
        can_split = not self.pieces_cross_markers
        decoder = _Decoder(model)

        def normalize_and_split(texts: ArrowColumn) -> pa.ListArray:
            normalize = SentencePieceProcessor(model_proto=model.value).normalize
            # Normalized text contains no spaces, so a space can safely replace the multi-byte marker.
            normalized = (
                normalize(text.as_py() or "")
                .replace(WORD_BOUNDARY_MARKER, " ")
                .encode()
                for text in texts
            )
            data, offsets = flatten_bytes(pa.array(normalized, pa.binary()))
            is_boundary = np.zeros(len(data), bool)
            if can_split:
                is_boundary[1:] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            return split_texts(data, offsets, is_boundary)

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            processor = SentencePieceProcessor(
                model_proto=model.value + _IDENTITY_NORMALIZER_SPEC
            )
            batches = (
                chunks[start : start + _CHUNKS_PER_CALL]
                for start in range(0, len(chunks), _CHUNKS_PER_CALL)
            )
            ids_type = pa.list_(pa.int32())
            ids = [
                pa.array(
                    processor.encode(batch.view("utf8").to_pylist(), num_threads=1),
                    ids_type,
                )
                for batch in batches
            ]
            return pa.chunked_array(ids, ids_type).combine_chunks()

        def build_output(ids: pa.ListArray) -> Columns:
            return (
                {"ids": ids, "decoded": decoder.texts(ids)}
                if with_decoded
                else {"ids": ids}
            )

        schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
        return encode_by_chunks(
            docs,
            F.make_valid_utf8("text"),
            normalize_and_split,
            encode_chunks,
            build_output,
            schema,
            block_bytes,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids with SentencePiece. Return null for a null array."""
        decoder = _Decoder(self._model)

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return decoder.texts(id_lists)

        return decoded(ids)


class _Decoder:
    """A decoder that lazily loads the model once per task."""

    def __init__(self, model: Broadcast):
        self._model = model
        self._processor: SentencePieceProcessor | None = None

    def texts(self, id_lists: pa.Array) -> pa.Array:
        if self._processor is None:
            self._processor = SentencePieceProcessor(model_proto=self._model.value)
        ids, offsets = flatten_lists(id_lists)
        sequences = np.split(
            ids.fill_null(self._processor.unk_id()).to_numpy(), offsets[1:]
        )[:-1]
        texts = [
            self._processor.decode(sequence.tolist()) if len(sequence) else ""
            for sequence in sequences
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
