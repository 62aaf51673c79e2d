import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from candlemill.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from candlemill.llm.pieces import decode_pieces, encode_pieces, read_codec
from candlemill.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    to_multiset,
    with_conflicting_columns,
    make_docs_df,
    random_texts,
    random_words,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    "tion",
    "responsibilities",
    " ",
    "  ",
    " " * 9,
    "\n",
    "\t",
    "▁",
]
TEXT_FRAGMENTS += [
    "<s>",
    "<0x41>",
    "ﬁ",
    "é",
    "é",
    "漢",
    "𐍈",
    "😀",
    "1",
    "==",
    "---",
    "\x00",
    "ла",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("rare_symbols", [0, 3000])
def test_suffix_array_finds_all_occurrences(rare_symbols):
    rng = np.random.default_rng(0)
    common_symbols = np.tile(rng.choice([1, 1, 1, 3], 300), 3)
    symbols = np.concatenate([np.arange(rare_symbols) + 5, [0], common_symbols, [0]])
    patterns = np.zeros((42, 40), np.int64)
    for size in range(1, 41):
        patterns[size - 1, :size] = common_symbols[size : 2 * size]
    patterns[40:, :2] = [[1, 2], [9999, 1]]
    index = SuffixArray(symbols, 40)
    windows = np.lib.stride_tricks.sliding_window_view(index.symbols, 40)
    for pattern, low, high in zip(patterns, *index.find(patterns)):
        expected = np.flatnonzero(((windows == pattern) | (pattern == 0)).all(axis=1))
        assert sorted(index.order[low:high]) == expected.tolist()


def test_piece_ids_match_sentencepiece(model_file, library):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    texts = [
        *random_texts(TEXT_FRAGMENTS, 2000, 16),
        *random_texts(pieces, 4000, 12),
        *(" " * n for n in range(50)),
    ]
    assert read_codec(model_file).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_encodes_edge_case_rows_and_flags_round_trips(spark, model_file, library):
    rows = with_edge_case_rows(
        [" Two  𐍈\n", "a▁mark", " ".join(random_words(0, 60_000)), "a" * 5000]
    )
    assert to_multiset(
        encode_pieces(make_docs_df(spark, rows), model_file)
    ) == to_multiset(
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    candidate_ids = [0, 35, 68, 198, 172, 243, 259, 264, 272, 28705, 28708]
    id_lists = [
        [1, *rng.choices(candidate_ids, k=rng.randint(0, 6)), 2] for _ in range(300)
    ]
    rows = [*enumerate(id_lists), (None, None), (-1, []), (-2, [None, 10**6, -5])]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    )
    expected = [
        *enumerate(library.decode(id_lists)),
        (None, ""),
        (-1, ""),
        (-2, " ⁇ " * 3),
    ]
    assert to_multiset(decode_pieces(encoded_df, model_file)) == to_multiset(expected)


def as_unigram(model):
    """Switch to unigram with synthetic scores in 0.5 steps, so sums are exact and ties common."""
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(4, 24) / 2


def without_byte_pieces(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


def normalising(model):
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    charsmap = ModelProto.FromString(
        normalizer_proto
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = charsmap
    model.normalizer_spec.remove_extra_whitespaces = True


def without_leading_space(model):
    model.normalizer_spec.add_dummy_prefix = False


def write_model_variant(model_file, changes, output_dir):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    for change in changes:
        change(model)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


@pytest.mark.parametrize(
    "changes",
    [
        [as_unigram],
        [as_unigram, without_leading_space, without_byte_pieces],
        [as_unigram, without_leading_space, normalising],
        [without_byte_pieces, normalising],
    ],
    ids=lambda changes: "-".join(change.__name__ for change in changes),
)
def test_model_variants_match_sentencepiece(model_file, library, changes, tmp_path):
    variant_path = write_model_variant(model_file, changes, tmp_path)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    texts = [
        *random_texts(TEXT_FRAGMENTS, 2000, 16),
        *random_texts(pieces, 4000, 12),
        *(" " * n for n in range(50)),
    ]
    codec = read_codec(variant_path)
    reference = SentencePieceProcessor(model_file=variant_path)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


def test_normalising_unigram_model_encodes_edge_case_rows_in_spark(
    spark, model_file, tmp_path
):
    variant_path = write_model_variant(
        model_file, [as_unigram, normalising, without_byte_pieces], tmp_path
    )
    reference = SentencePieceProcessor(model_file=variant_path)
    lossy_texts = ["ﬁne", "two  spaces", "𐍈𐍈", " \n\t"]
    rows = with_edge_case_rows(
        ["plain", *lossy_texts, " ".join(random_words(0, 20_000))]
    )
    assert to_multiset(
        encode_pieces(make_docs_df(spark, rows), variant_path)
    ) == to_multiset(
        (doc_id, reference.encode(text or ""), text not in lossy_texts)
        for doc_id, text in rows
    )


def test_rejects_unsupported_model_type(model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="needs the BPE type"):
        read_codec(str(tmp_path / "other.model"))


def test_empty_input_returns_no_rows(spark, model_file):
    assert encode_pieces(make_docs_df(spark, []), model_file).isEmpty()
