"""Exact token counts of texts and all their prefixes, for token budgets and truncation.

Truncating a text changes how its last word is encoded, so prefix token counts cannot be derived
from the offsets of a full encoding. This module computes the count for every prefix in one pass
(see :mod:`candlemill.llm.prefix_bpe`). The vocabulary is broadcast, so no shuffle is needed.

Counts match the ``tokenizers`` library without added special tokens; a special token that appears
in a text counts as one token. Two kinds of byte-level BPE tokenizer are supported: those that keep
spaces in their tokens, and those that lowercase the text and use an end-of-word suffix.
"""

import json
import re
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    left,
    octet_length,
    transform,
    when,
)
from tokenizers import Regex, normalizers, pre_tokenizers

from candlemill.llm.arrays import (
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from candlemill.llm.prefix_bpe import PrefixBpe
from candlemill.llm.tasks import map_texts, broadcast_with_code, text_or_empty

TOKEN_LIMIT = 2048

_CHUNK_BYTES = 2 << 20
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# All cased scripts are in the first two Unicode planes, and all scripts are in the first four.
_CASED_PLANES_END = 0x20000
_SCRIPT_PLANES_END = 0x40000

# Normalizer and pre-tokenizer steps of the two supported tokenizer types.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_STEPS = [{**_BYTE_LEVEL, "use_regex": True}]
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_END_OF_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
# These options would change the token counts, so they must be disabled.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``,
    with the ``fitting_chars`` and ``fitting_tokens`` of the longest prefix within the limit.

    Null text is treated as empty, a count equal to the limit is not over it, and long texts are
    counted in full. Rows are processed independently, including those with null or duplicate ids.
    Empty input yields empty output. Prefixes are defined as in :func:`count_prefix_tokens`.
    """
    counter = broadcast_with_code(docs.sparkSession, PrefixCounter(tokenizer_file))

    def count_batch(texts: pa.Array) -> pa.Array:
        results = []
        for prefix_counts in counter.value.tables(texts.to_pylist())[1]:
            max_chars = len(prefix_counts) - 1 - (prefix_counts[::-1] <= limit).argmax()
            results.append((prefix_counts[-1], max_chars, prefix_counts[max_chars]))
        total, chars, tokens = np.array(results, np.int64).reshape(-1, 3).T
        return to_struct_array(total=total, chars=chars, tokens=tokens)

    token_stats = map_texts(
        count_batch, "text", "total long, chars long, tokens long", _CHUNK_BYTES
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    counts_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_stats.alias("found")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        col("found.total").alias("n_tokens"),
        (col("found.total") > limit).alias("over_limit"),
        col("found.chars").alias("fitting_chars"),
        col("found.tokens").alias("fitting_tokens"),
    )


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and a reusable ``prefix_tokens`` array for each row of ``docs``.

    Element ``n`` is the token count of the first ``n`` characters; counts can decrease when a word
    is completed. ``text`` is NFC-normalized if the tokenizer applies NFC, and null becomes empty.
    """
    counter = broadcast_with_code(docs.sparkSession, PrefixCounter(tokenizer_file))

    def build_prefix_tables(texts: pa.Array) -> pa.Array:
        normalized, tables = counter.value.tables(texts.to_pylist())
        counts = pa.array(tables, pa.list_(pa.int32()))
        return to_struct_array(
            text=pa.array(normalized, pa.string()), prefix_tokens=counts
        )

    table_col = map_texts(
        build_prefix_tables,
        "text",
        "text string, prefix_tokens array<int>",
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", table_col.alias("table")).select("doc_id", "table.*")


def truncate_to_token_budget(prefix_counts: DataFrame, budget: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``n_tokens`` for each row's longest prefix of at most
    ``budget`` tokens. Takes the output of :func:`count_prefix_tokens` and needs no tokenizer.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
    )
    return prefix_counts.select(
        "doc_id", "text", "prefix_tokens", array_max(valid_lengths).alias("cut")
    ).select(
        "doc_id",
        left("text", "cut").alias("text"),
        get("prefix_tokens", "cut").cast("long").alias("n_tokens"),
    )


class PrefixCounter:
    """Pre-tokenizes texts according to a tokenizer file and accumulates per-word prefix counts."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        steps = _get_pipeline_steps(config["normalizer"]) + _get_pipeline_steps(
            config["pre_tokenizer"]
        )
        options = [model.get(name) for name in _MODEL_OPTIONS]
        options += [
            token[name] for token in added_tokens for name in _SPECIAL_TOKEN_OPTIONS
        ]
        is_supported = model["type"] == "BPE" and steps in (
            _BYTE_LEVEL_STEPS,
            _END_OF_WORD_STEPS,
        )
        if any(options) or not is_supported:
            raise ValueError(
                f"{tokenizer_file} is not a supported byte-level BPE tokenizer"
            )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.bpe = PrefixBpe(merges, model.get("end_of_word_suffix") or "")
        self.keeps_spaces = steps == _BYTE_LEVEL_STEPS
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        # Unicode versions differ between libraries, so classify characters with the tokenizer's.
        all_chars = (
            "".join(map(chr, range(_SCRIPT_PLANES_END)))
            .encode(errors="replace")
            .decode()
        )
        self.kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, pattern in (
            (_SPACE, r"\s+"),
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
        ):
            splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (start, end) in splitter.pre_tokenize_str(all_chars):
                self.kinds[start:end] = char_class
        self.folded = np.arange(len(self.kinds), dtype=np.int32)
        self.second_folded = {}
        if not self.keeps_spaces:
            cased = "\0".join(all_chars[1:_CASED_PLANES_END])
            lowercased = normalizers.Lowercase().normalize_str(cased).split("\0")
            self.folded[1:_CASED_PLANES_END] = [ord(chars[0]) for chars in lowercased]
            self.second_folded = {
                c: ord(chars[1])
                for c, chars in enumerate(lowercased, 1)
                if len(chars) > 1
            }

    def tables(self, texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
        """Return the normalized texts and the prefix token counts of each.

        Special tokens split a text into independent segments. An incomplete special token is
        ordinary text, so all but its last character is counted with the preceding segment.
        """
        split_texts = [self.specials.split(text) for text in texts]
        segments = []
        for pieces in split_texts:
            pieces[::2] = map(self._composed, pieces[::2])
            segments += [
                segment + special[:-1]
                for segment, special in zip(pieces[::2], [*pieces[1::2], ""])
            ]
        segment_tables = iter(self._ordinary_tables(segments))
        tables = []
        for pieces in split_texts:
            token_offset, segment_counts = 0, []
            for segment in pieces[::2]:
                segment_counts.append(next(segment_tables) + token_offset)
                token_offset = segment_counts[-1][len(segment)] + 1
            tables.append(np.concatenate(segment_counts))
        return ["".join(pieces) for pieces in split_texts], tables

    def _composed(self, text: str) -> str:
        if self.keeps_spaces or unicodedata.is_normalized("NFC", text):
            return text
        return normalizers.NFC().normalize_str(text)

    def _ordinary_tables(self, texts: list[str]) -> list[np.ndarray]:
        code_points = to_code_points("".join(texts))
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        expanded_idx = np.flatnonzero(
            np.isin(code_points, list(self.second_folded), kind="sort")
        )
        extra_chars = [
            self.second_folded[char] for char in code_points[expanded_idx].tolist()
        ]
        chars = np.insert(self.folded[code_points], expanded_idx + 1, extra_chars)
        totals = self._running_totals(
            chars, offsets + np.searchsorted(expanded_idx, offsets)
        )
        totals = np.delete(totals, expanded_idx + 1 + np.arange(len(expanded_idx)))
        return [
            totals[start : end + 1] - totals[start]
            for start, end in zip(offsets, offsets[1:])
        ]

    def _running_totals(
        self, chars: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative token count at each position, including all preceding texts."""
        char_classes = self.kinds[chars]
        is_text_boundary = np.zeros(len(chars) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_word_boundary, space_spans = self._run_edges(
            chars, char_classes, is_text_boundary
        )
        long_contractions = _mark_contractions(
            chars, is_word_boundary, is_text_boundary
        )
        boundaries = np.flatnonzero(is_word_boundary)

        data = np.frombuffer(
            chars.tobytes().decode("utf-32-le").encode() + b" ", np.uint8
        )
        byte_offsets = np.flatnonzero(data >> 6 != 2).astype(np.int32)
        words = to_binary_array(data, byte_offsets[boundaries]).dictionary_encode()
        table, table_offsets = self.bpe.prefix_counts(words.dictionary)
        word_ids = words.indices.to_numpy()
        if not self.keeps_spaces:
            is_whitespace = np.zeros(len(words.dictionary), bool)
            is_whitespace[word_ids] = char_classes[boundaries[:-1]] == _SPACE
            table[np.repeat(is_whitespace, np.diff(table_offsets))] = 0

        word_lengths = np.diff(boundaries)
        table_idx = np.repeat(
            (table_offsets[word_ids] - byte_offsets[boundaries[:-1]]).astype(np.int32),
            word_lengths,
        )
        table_idx += byte_offsets[1:]
        token_offsets = lengths_to_offsets(table[table_offsets[1:] - 1][word_ids])[
            :-1
        ].astype(np.int32)
        totals = np.zeros(len(chars) + 1, np.int32)
        totals[1:] = np.repeat(token_offsets, word_lengths) + table[table_idx]

        # Two kinds of prefix are pre-tokenized differently from the full text: "'l" is two words
        # until it becomes "'ll", and a whitespace run is one word until other text follows it.
        totals[long_contractions + 2] = totals[long_contractions] + 2
        starts, ends = byte_offsets[space_spans]
        space_runs = to_binary_array(
            data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        table, table_offsets = self.bpe.prefix_counts(space_runs)
        totals[space_spans[1]] = totals[space_spans[0]] + table[table_offsets[1:] - 1]
        return totals

    def _run_edges(
        self, chars: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word boundary mask and the spans of whitespace runs that are split in two."""
        is_word_boundary = is_text_boundary.copy()
        is_word_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        if not self.keeps_spaces:
            is_word_boundary[:-1] |= char_classes == _NUMBER
            return is_word_boundary, np.empty((2, 0), np.int64)
        run_offsets = np.flatnonzero(is_word_boundary)
        is_space_before_word = (
            char_classes[run_offsets[:-1]] == _SPACE
        ) & ~is_text_boundary[run_offsets[1:]]
        starts = run_offsets[:-1][is_space_before_word]
        ends = run_offsets[1:][is_space_before_word]
        is_word_boundary[ends - 1] = True
        is_word_boundary[ends] = chars[ends - 1] != ord(" ")
        return is_word_boundary, np.stack([starts, ends])[:, ends - starts > 1]


def _mark_contractions(
    chars: np.ndarray, is_word_boundary: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Mark contractions in ``is_word_boundary`` in place; return the starts of 3-character ones."""
    apostrophes = np.flatnonzero((chars == ord("'")) & is_word_boundary[:-1])
    long_contractions = []
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[chars[starts + offset] == ord(letter)]
        is_word_boundary[starts + 1] = False
        is_word_boundary[starts + len(contraction)] = True
        if len(contraction) == 3:
            long_contractions.append(starts)
    return np.concatenate(long_contractions)


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]
