"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The search index is
broadcast and documents are scanned within their partitions, so no text is shuffled. A benchmark
too large for one broadcast is sharded, at the cost of one extra scan per additional shard.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from candlemill.llm.arrays import (
    group_values_by_row,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from candlemill.llm.tasks import map_texts, broadcast_with_code, text_or_empty
from candlemill.llm.words import ALPHANUMERIC_TABLE, Words
from candlemill.operators.skew import lookup_join
from candlemill.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_LANE_WORDS = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The
    patterns are all n-grams of ``window_size`` words in ``benchmark`` (``item_id``, ``text``); a
    shorter item is a single pattern. ``hit_words`` holds the zero-based positions of the words
    covered by any match, and ``item_ids`` holds the ids of the matched items as sorted strings.

    Null or empty texts in either table have no words, and an empty benchmark matches nothing.
    Texts are never truncated. Each row is processed independently, even if its id is null or
    duplicated. Item ids are deduplicated; an item with a null id contributes to ``hit_words`` but
    is omitted from ``item_ids``.
    """
    hits_df = _find_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, window_size, shard_bytes
    )
    return hits_df.select("row.doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    hits_df = _find_benchmark_hits(docs, benchmark, window_size, shard_bytes)
    return hits_df.filter(size("hits.hit_words") == 0).select("row.*")


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its benchmark ``hits``."""
    shards = _shard_benchmark(benchmark, shard_bytes)
    indexes = (
        broadcast_with_code(docs.sparkSession, BenchmarkIndex(items, window_size))
        for items in shards
    )
    rows_df = docs.select(struct("*").alias("row"))
    hits_df = rows_df.withColumn("hits", _hits(next(indexes)))
    extra_hit_dfs = [_find_shard_hits(rows_df, index) for index in indexes]
    return _merge_hits(hits_df, extra_hit_dfs) if extra_hit_dfs else hits_df


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items as one or more shards of up to roughly ``shard_bytes`` each."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    (total_bytes,) = items_df.agg(F.sum(octet_length("text") + 32)).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    for shard_id in range(num_shards):
        is_in_shard = pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        yield items_df.filter(is_in_shard).distinct().toArrow()


def _hits(index: Broadcast) -> Column:
    return map_texts(lambda texts: index.value.hits(texts), "row.text", _HITS_SCHEMA)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty("row.text"), 256)).alias("digest")


def _find_shard_hits(rows_df: DataFrame, index: Broadcast) -> DataFrame:
    """Materialize one shard's hits, keyed by text digest, then destroy its broadcast index."""
    hits_df = rows_df.select(_text_digest(), inline(array(_hits(index))))
    materialized_df = materialize(hits_df.filter(size("hit_words") > 0).drop("n_words"))
    index.destroy()
    return materialized_df


def _merge_hits(hits_df: DataFrame, extra_hit_dfs: list[DataFrame]) -> DataFrame:
    fields = ["hit_words", "item_ids"]
    agg_exprs = [flatten(collect_set(field)).alias(field) for field in fields]
    merged_df = materialize(
        reduce(DataFrame.union, extra_hit_dfs).groupBy("digest").agg(*agg_exprs),
        extra_hit_dfs,
    )
    row_bytes = 32 + 4 * size("hit_words") + octet_length(to_json("item_ids"))
    joined_df = lookup_join(
        hits_df.select("*", _text_digest()),
        merged_df,
        ["digest"],
        row_bytes,
        "row.doc_id",
    )
    hits = col("hits")
    for field in fields:
        sorted_union = array_sort(array_union(f"hits.{field}", field))
        hits = hits.withField(field, coalesce(sorted_union, f"hits.{field}"))
    return joined_df.select("row", hits.alias("hits"))


class BenchmarkIndex:
    """Search index over a set of benchmark items.

    The shortest pattern limits the maximum shift, so each pattern length gets its own matcher.
    """

    def __init__(self, items: pa.Table, window_size: int):
        if window_size < 1:
            raise ValueError("a window needs at least one word")
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        self.item_ids = items["item_id"].combine_chunks().unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        pattern_lengths = np.minimum(words.counts, window_size)
        self.searches = []
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            window_counts = np.where(
                pattern_lengths == length, words.counts - length + 1, 0
            )
            starts = concat_ranges(words.offsets[:-1], window_counts)
            self.searches.append(
                WuManber(words, starts, length, np.repeat(item_indices, window_counts))
            )

    def hits(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TABLE)
        is_hit = np.zeros(len(words), bool)
        row_item_keys = [np.empty(0, np.int64)]
        for matcher in self.searches:
            starts, pattern_ids = matcher.occurrences(words)
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            rows, pattern_ids = np.divmod(
                np.unique(words.rows_of(starts) << 32 | pattern_ids), 1 << 32
            )
            counts, item_indices = matcher.items_of(pattern_ids)
            row_item_keys.append(
                (np.repeat(rows, counts) << 32 | item_indices)[item_indices >= 0]
            )
        hit_words = np.flatnonzero(is_hit)
        word_rows = words.rows_of(hit_words)
        positions = (hit_words - words.offsets[word_rows]).astype(np.int32)
        item_rows, item_indices = np.divmod(
            np.unique(np.concatenate(row_item_keys)), 1 << 32
        )
        return to_struct_array(
            n_words=words.counts,
            hit_words=group_values_by_row(positions, word_rows, len(texts)),
            item_ids=group_values_by_row(
                self.item_ids.take(item_indices), item_rows, len(texts)
            ),
        )


class WuManber:
    """Matcher for the ``length``-word patterns that start at word indices ``first`` in ``source``.

    A *block* is a short sequence of consecutive words. The shift table maps the block before the
    cursor to the distance the cursor can advance without skipping a match. When the shift is zero,
    the block's hash bucket lists the patterns with that suffix, sorted by prefix hash. Candidates
    whose prefix hash also matches are verified against the text.
    """

    def __init__(
        self, source: Words, first: np.ndarray, length: int, item_indices: np.ndarray
    ):
        self.length = length
        self.block = min(3, length // 2 + 1)
        self.slot_bits = min(24, (32 * (len(first) + length)).bit_length())

        self.shifts = np.full(
            1 << self.slot_bits, min(255, length - self.block + 1), np.uint8
        )
        for end in range(self.block, length + 1):
            self.shifts[self._slots(source, first + end)] = min(255, length - end)

        keys = self._bucket_keys(source, first)
        sort_order = np.argsort(keys, kind="stable")
        first = first[sort_order]
        keys = keys[sort_order]
        item_indices = item_indices[sort_order]
        pattern_texts = pa.array(source.runs(first, first + length), pa.large_binary())
        pattern_ids = pattern_texts.dictionary_encode().indices.to_numpy()
        _, unique_indices, counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        self.keys = keys[unique_indices]
        self.source = source.joined
        self.starts = source.byte_offsets[first[unique_indices]]
        self.items = item_indices[np.argsort(pattern_ids, kind="stable")]
        self.item_offsets = lengths_to_offsets(counts)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern id of every match."""
        starts = self._possible_ends(words) - self.length
        starts = starts[
            words.rows_of(starts) == words.rows_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = starts[lengths_to_segment_ids(counts)]
        pattern_ids = concat_ranges(bucket_starts, counts)
        candidates = zip(
            words.runs(starts, starts + self.length), self.starts[pattern_ids].tolist()
        )
        is_match = np.array(
            [
                self.source.startswith(ngram + b" ", offset)
                for ngram, offset in candidates
            ],
            bool,
        )
        return starts[is_match], pattern_ids[is_match]

    def items_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's benchmark occurrence count and each occurrence's item index."""
        starts = self.item_offsets[pattern_ids]
        counts = self.item_offsets[pattern_ids + 1] - starts
        return counts, self.items[concat_ranges(starts, counts)]

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Return the positions with a zero shift, scanning fixed-size word lanes in lockstep."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes(ends - self.block, ends)
        return (hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def _bucket_keys(self, words: Words, first: np.ndarray) -> np.ndarray:
        suffix_slots = self._slots(words, first + self.length)
        return suffix_slots << self.slot_bits | self._slots(words, first + self.block)
