"""Batched SentencePiece encoding and decoding using suffix-array matching.

The distinct words of a batch are concatenated and indexed. A binary search for each piece finds
all its occurrences, which form the edges of a lattice. Edges are sorted by position and relaxed in
that order (see :mod:`candlemill.llm.piece_lattice`). The model is broadcast, so no shuffle is
needed.

BPE models produce the same ids as the ``sentencepiece`` library. Unigram models do too, except
where the library's single-precision sums cannot distinguish two paths. Input normalization, if the
model uses it, is delegated to the library.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from candlemill.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    chunk_slices,
    to_struct_array,
)
from candlemill.llm.piece_lattice import Lattice, relax_by_merges, relax_by_scores
from candlemill.llm.piece_model import SPACE_MARK, PieceModel, read_model
from candlemill.llm.piece_pairs import PiecePairs
from candlemill.llm.tasks import map_texts, broadcast_with_code, chunk_texts

_SPACE = ord(" ")
_BATCH_BYTES = 6 << 20
_INDEX_BYTES = 1 << 20
_IDS_PER_BATCH = 1 << 21


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row of ``docs``, returning ``doc_id``, ``piece_ids`` and ``round_trips``.

    No BOS or EOS ids are added. Out-of-vocabulary characters become byte pieces, or one unknown
    piece per run if the model has no byte fallback. ``round_trips`` indicates whether the ids
    decode to the original text. It is false if the text has unknown pieces, is changed by
    normalization, or contains U+2581, the SentencePiece space marker.

    Null or empty texts produce no ids, and texts are never truncated. Ties go to the leftmost merge
    (BPE) or to the path with the longer last piece (unigram). Each row is processed independently,
    even if its id is null or duplicated. Other columns are ignored, and empty input produces empty
    output.
    """
    codec = broadcast_with_code(docs.sparkSession, read_codec(model_file))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return to_struct_array(
            piece_ids=ids, round_trips=pc.equal(codec.value.decode(ids), texts)
        )

    encoded = map_texts(
        encode, "text", "piece_ids array<int>, round_trips boolean", _BATCH_BYTES
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row of ``encoded_df`` (``doc_id``, ``piece_ids``) to ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string, and BOS and EOS ids are skipped. Null or
    out-of-range ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = broadcast_with_code(encoded_df.sparkSession, read_codec(model_file))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.list_value_length(ids).to_numpy(), _IDS_PER_BATCH)
        return pa.concat_arrays([codec.value.decode(ids[chunk]) for chunk in chunks])

    ids = coalesce("piece_ids", array()).cast("array<long>")
    return encoded_df.select("doc_id", decode(ids).alias("text"))


def read_codec(model_file: str) -> "PieceCodec":
    return PieceCodec(read_model(model_file))


class PieceCodec:
    """Batch encoder and decoder between texts and piece ids."""

    def __init__(self, model: PieceModel):
        self.byte_ids = model.byte_ids
        self.unknown = model.unknown
        self.adds_space = model.adds_space
        self.normaliser = model.normaliser
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.patterns = np.zeros(
            (len(model.surfaces), max(map(len, model.ids))), np.int32
        )
        for piece, piece_id in model.ids.items():
            self.patterns[piece_id, : len(piece)] = to_code_points(piece) + 1
        if model.is_bpe:
            pairs = PiecePairs(model.ids, model.scores)
            self.relax = partial(relax_by_merges, pairs)
            self.sought = np.flatnonzero(pairs.is_reachable).astype(np.int32)
        else:
            self.relax = partial(relax_by_scores, model.scores)
            self.sought = np.fromiter(model.ids.values(), np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word, splitting before each space that follows a non-space.

        Pieces can only have leading spaces, so no piece spans such a boundary.
        """
        data, offsets = self._normalised(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        chunks = chunk_texts(words.dictionary, _INDEX_BYTES)
        encoded_chunks = [
            self._encode_words(words.dictionary[chunk]) for chunk in chunks
        ]
        ids_by_word = pa.concat_arrays(encoded_chunks).take(words.indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, byte_offsets = to_byte_buffers(self.surfaces.take(ids))
        row_offsets = byte_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        starts = row_offsets[:-1].copy()
        ends = row_offsets[1:]
        if self.adds_space:
            nonempty_rows = np.flatnonzero(starts < ends)
            first_visible_ids = ids[
                np.searchsorted(byte_offsets, starts[nonempty_rows], "right") - 1
            ]
            starts[nonempty_rows] += self.patterns[first_visible_ids, 0] == _SPACE + 1
        return pa.array(
            [_decode_utf8(data[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' bytes and offsets after any normalization and dummy prefix."""
        if self.normaliser is not None:
            texts = pa.array(
                self.normaliser.normalize(texts.to_pylist()), pa.large_string()
            )
        data, offsets = to_byte_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
        if self.adds_space and self.normaliser is None:
            is_nonempty = np.diff(offsets) > 0
            return np.insert(
                data, offsets[:-1][is_nonempty], _SPACE
            ), offsets + lengths_to_offsets(is_nonempty)
        return data, offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = to_byte_buffers(words)
        delimited = np.insert(data, byte_offsets[1:], _SPACE)
        char_to_byte = np.append(np.flatnonzero(delimited >> 6 != 2), len(delimited))
        word_boundaries = np.searchsorted(
            char_to_byte, byte_offsets + np.arange(len(byte_offsets))
        )
        symbols = to_code_points(delimited.tobytes().decode()) + 1
        symbols[word_boundaries[1:] - 1] = 0

        lattice = Lattice(symbols, self.patterns, self.sought)
        starts, pieces = lattice.trace_back(self.relax(lattice, self.unknown))
        is_known = pieces != self.unknown
        is_oov = ~is_known & (symbols[starts] > 0)
        if not len(self.byte_ids):
            keep_mask = is_known | (is_oov & run_start_mask(is_oov))
            return to_list_array(
                pieces[keep_mask], np.searchsorted(starts[keep_mask], word_boundaries)
            )

        id_counts = is_known.astype(np.int64)
        oov_indices = np.flatnonzero(is_oov)
        oov_starts = starts[oov_indices]
        id_counts[oov_indices] = char_to_byte[oov_starts + 1] - char_to_byte[oov_starts]
        ids = np.repeat(pieces, id_counts)
        id_offsets = lengths_to_offsets(id_counts)
        oov_bytes = delimited[
            concat_ranges(char_to_byte[oov_starts], id_counts[oov_indices])
        ]
        ids[concat_ranges(id_offsets[oov_indices], id_counts[oov_indices])] = (
            self.byte_ids[oov_bytes]
        )
        return to_list_array(ids, id_offsets[np.searchsorted(starts, word_boundaries)])


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
