"""Deduplicate exact substrings across documents using suffix automata over sharded reference text.

Matching every document against every shard would be quadratic in corpus size, so text is routed
first. A *window* is a sequence of ``min_words`` consecutive words. Its *anchor* (minimizer) is the
minimum hash of its shorter n-grams, so identical windows share an anchor. An anchor's *owner* is
the document with the smallest ID that contains it.

1. Windows whose anchor appears in no other document are unique and are skipped.
2. The owners' windows form the reference text, which is sharded with one automaton per shard.
3. All other windows are streamed through their owner's shard to compute matching statistics. The
   automata with the most text to stream are broadcast, up to a size limit. The remaining shards
   are cogrouped with their passages in a shuffle.
4. A window not found in its owner may still occur in two later documents. These few windows are
   reprocessed, using a hash of the full window as the anchor, until none remain.

Hashes are used only for routing. Matches are always verified by an automaton.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.arrays import lengths_to_segment_ids, concat_ranges, run_start_mask
from candlemill.llm.suffix_automaton import SuffixAutomaton
from candlemill.llm.tasks import ddl_to_arrow_schema, map_chunks, text_or_empty
from candlemill.llm.words import CASE_PRESERVING_TABLE, Words
from candlemill.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salt_join_inputs,
    salted_join,
)
from candlemill.runtime import materialize, materialize_result

MIN_WORDS = 50
SHARD_WORDS = 1 << 15
BROADCAST_WORDS = 1 << 19

# Route long documents in sections so that a whole document never has to fit in one automaton.
_SECTION_WINDOWS = 1 << 13
_STREAMED_PER_STORED_WORD = 16
_MAX_BROADCAST_SHARDS = 1024

# ``version`` is a hash of the text that distinguishes rows with the same ID.
_DOCUMENT_KEYS = ["doc_id", "version"]
_PASSAGE_KEYS = [*_DOCUMENT_KEYS, "offset"]
_PASSAGE_FIELDS = "doc_id long, version int, offset int"
_MATCH_RESULT_SCHEMA = f"{_PASSAGE_FIELDS}, stop int, text binary"


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove passages that already appear in a document with a smaller ID.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and the remaining ``text`` per row.

    Text is split on ASCII whitespace and compared without normalization. A word is removed if it
    falls in a sequence of ``min_words`` words found in the original text of a document with a
    smaller ID. ``removed`` lists the maximal spans as zero-based word offsets, ``start`` and
    exclusive ``stop``. The remaining words are joined with single spaces. Repetition within a
    single document is not removed.

    Null or empty text has no words, and long text is never truncated. Rows with the same ID are not
    deduplicated against each other, and each produces an output row. Rows with a null ID are
    returned but excluded from matching. Empty input yields empty output.

    Each shard holds about ``shard_words`` words of reference text, and the broadcast shards hold at
    most ``broadcast_words`` in total. Neither setting affects the result.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    keyed_df = docs_df.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        text_or_empty().alias("text"),
    )
    spans_df = materialize_result(
        lambda: _find_repeated_spans(keyed_df, min_words, shard_words, broadcast_words)
    )
    joined_df = lookup_join(
        keyed_df, spans_df, _DOCUMENT_KEYS, 32 * F.size("spans"), "text"
    )
    return map_chunks(
        joined_df,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, removed array<struct<start:long,stop:long>>,"
        " text string",
    )


def _find_repeated_spans(
    docs_df: DataFrame, window_size: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return the possibly overlapping duplicate ``spans`` for each document that has any."""
    pending_df = docs_df.filter(isnotnull("doc_id")).withColumn("offset", lit(0))
    anchor_words = -(-window_size // 3)
    matched_dfs = []
    while not (matched_dfs and pending_df.isEmpty()):
        passages_df = _find_shared_passages(pending_df, window_size, anchor_words)
        results_df = materialize(
            _match_against_shards(
                passages_df, window_size, shard_words, broadcast_words
            ),
            [passages_df],
        )
        matched_dfs.append(results_df.filter(isnull("text")))
        pending_df = results_df.filter(isnotnull("text")).drop("stop")
        anchor_words = window_size
    spans = collect_set(struct("offset", "stop")).alias("spans")
    return reduce(DataFrame.union, matched_dfs).groupBy(*_DOCUMENT_KEYS).agg(spans)


def _find_shared_passages(
    pending_df: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Return passages whose anchors occur in multiple documents, with their ``home`` routing key."""
    anchors_df = materialize(
        map_chunks(
            pending_df,
            lambda chunk: _compute_anchors(chunk, window_size, anchor_words),
            f"{_PASSAGE_FIELDS}, first int, stop int, anchor long",
        )
    )
    runs_df = materialize(_assign_window_runs(anchors_df), [anchors_df])
    joined_df = lookup_join(
        pending_df, runs_df, _PASSAGE_KEYS, 48 * F.size("claims"), "text", "inner"
    )
    output_schema = (
        f"{_PASSAGE_FIELDS}, home long, is_reference boolean, n_words long, text binary"
    )
    return materialize(
        map_chunks(
            joined_df, lambda chunk: _slice_passages(chunk, window_size), output_schema
        ),
        [runs_df],
    )


def _compute_anchors(
    passages: pa.RecordBatch, window_size: int, anchor_words: int
) -> dict:
    """Return the ranges ``[first, stop)`` of consecutive windows that share an ``anchor``."""
    words = Words(passages["text"], CASE_PRESERVING_TABLE)
    starts = np.arange(len(words) - anchor_words + 1)
    min_hashes = words.hashes(starts, starts + anchor_words)
    width = 1
    while step := min(width, window_size - anchor_words + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_counts = np.maximum(0, words.counts - window_size + 1)
    row_ids = lengths_to_segment_ids(window_counts)
    anchors = min_hashes[concat_ranges(words.offsets[:-1], window_counts)]
    positions = concat_ranges(passages["offset"].to_numpy(), window_counts)
    run_starts = np.flatnonzero(
        run_start_mask(anchors, row_ids, positions // _SECTION_WINDOWS)
    )
    return {
        **{name: passages[name].take(row_ids[run_starts]) for name in _PASSAGE_KEYS},
        "first": positions[run_starts],
        "stop": positions[run_starts] + np.diff(run_starts, append=len(row_ids)),
        "anchor": anchors[run_starts].view(np.int64),
    }


def _assign_window_runs(anchors_df: DataFrame) -> DataFrame:
    """Merge each passage's windows into maximal runs by ``home``, a hash of owner and section."""
    section = floor(col("first") / _SECTION_WINDOWS)
    shared_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min("doc_id"), F.max("doc_id"), F.max(section))
        .toDF("anchor", "owner", "last", "part")
        .filter("owner < last")
        .select("anchor", "owner", xxhash64("owner", "part").alias("home"))
    )
    routed_df = salted_join(
        anchors_df,
        shared_anchors_df,
        ["anchor"],
        find_hot_keys(anchors_df, ["anchor"]),
        "doc_id",
    )
    window_spec = Window.partitionBy(*_PASSAGE_KEYS).orderBy("first")
    continues_run = (lag("stop").over(window_spec) >= col("first")) & (
        lag("home").over(window_spec) == col("home")
    )
    return (
        routed_df.withColumn("begins", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(window_spec))
        .groupBy(
            *_PASSAGE_KEYS,
            "run",
            section,
            "home",
            expr("doc_id = owner").alias("is_reference"),
        )
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
        .groupBy(*_PASSAGE_KEYS)
        .agg(
            collect_list(struct("first", "stop", "home", "is_reference")).alias(
                "claims"
            )
        )
    )


def _slice_passages(passages: pa.RecordBatch, window_size: int) -> dict:
    """Extract the text of each window run in ``claims`` as a separate passage."""
    words = Words(passages["text"], CASE_PRESERVING_TABLE)
    row_ids = lengths_to_segment_ids(
        pc.list_value_length(passages["claims"]).to_numpy()
    )
    first, stop, routing_key, is_reference = passages["claims"].flatten().flatten()
    starts = (
        first.to_numpy() + (words.offsets[:-1] - passages["offset"].to_numpy())[row_ids]
    )
    word_counts = stop.to_numpy() - first.to_numpy() + window_size - 1
    return {
        **{name: passages[name].take(row_ids) for name in _DOCUMENT_KEYS},
        "offset": first,
        "home": routing_key,
        "is_reference": is_reference,
        "n_words": word_counts,
        "text": words.runs(starts, starts + word_counts),
    }


def _match_against_shards(
    passages_df: DataFrame, window_size: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Match each non-reference passage against its shard's automaton."""
    spark = passages_df.sparkSession
    stored_words = F.sum(when(col("is_reference"), col("n_words")).otherwise(0)).alias(
        "stored"
    )
    streamed_words = F.sum(when(~col("is_reference"), col("n_words"))).alias("streamed")
    num_shards = (passages_df.agg(stored_words).first()[0] or 0) // shard_words + 1
    passages_df = passages_df.withColumn("shard", pmod("home", lit(num_shards)))
    # Alias the columns: a self-cogroup requires distinct column references on each side.
    reference = passages_df.filter("is_reference").selectExpr(
        "shard AS shard", "text AS text"
    )
    candidates = passages_df.filter("NOT is_reference").select(
        "shard", *_PASSAGE_KEYS, "text"
    )

    shard_stats_df = materialize(
        passages_df.groupBy("shard").agg(stored_words, streamed_words)
    )
    top_shards = shard_stats_df.orderBy(desc("streamed"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_sizes = accumulate(row.stored for row in top_shards)
    broadcast_shards = [
        row.shard
        for row, size in zip(top_shards, cumulative_sizes)
        if size <= broadcast_words
    ]
    is_broadcast = col("shard").isin(broadcast_shards)

    by_shard = reference.filter(is_broadcast).groupBy("shard")
    automaton_rows = by_shard.applyInArrow(
        _serialize_automaton, "shard long, automaton binary"
    ).collect()
    broadcast_automata = spark.sparkContext.broadcast(dict(automaton_rows))
    schema = ddl_to_arrow_schema(_MATCH_RESULT_SCHEMA)

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_automaton = cache(
            lambda shard: cloudpickle.loads(
                zlib.decompress(broadcast_automata.value[shard])
            )
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_match_passages(batch, get_automaton, window_size)), schema
            )

    def match_cogrouped(
        candidate_table: pa.Table, reference_table: pa.Table
    ) -> pa.Table:
        automaton = _build_automaton(reference_table)
        return pa.Table.from_pylist(
            list(_match_passages(candidate_table, lambda _: automaton, window_size)),
            schema,
        )

    results_df = candidates.filter(is_broadcast).mapInArrow(
        match_broadcast, _MATCH_RESULT_SCHEMA
    )
    if len(broadcast_shards) == len(top_shards) < _MAX_BROADCAST_SHARDS:
        return results_df
    num_salts = ceil(col("streamed") / (_STREAMED_PER_STORED_WORD * shard_words))
    hot_keys_df = shard_stats_df.select("shard", num_salts.alias("_shares")).filter(
        "_shares > 1"
    )
    hot_keys_df = (
        broadcast(hot_keys_df) if fits_broadcast(hot_keys_df, 16) else hot_keys_df
    )
    salted_dfs = salt_join_inputs(
        candidates, reference, ["shard"], hot_keys_df, "doc_id"
    )
    candidates, reference = (
        df.filter(~is_broadcast).groupBy("shard", "_salt") for df in salted_dfs
    )
    return results_df.union(
        candidates.cogroup(reference).applyInArrow(
            match_cogrouped, _MATCH_RESULT_SCHEMA
        )
    )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        text.split() for text in reference["text"].unique().to_pylist()
    )


def _serialize_automaton(reference: pa.Table) -> pa.Table:
    serialized = zlib.compress(cloudpickle.dumps(_build_automaton(reference)), level=1)
    return pa.table({"shard": reference["shard"][:1], "automaton": [serialized]})


def _match_passages(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    window_size: int,
) -> Iterator[dict]:
    """Yield maximal matched and unmatched spans. ``text`` is null for matched spans."""
    spans_by_text = {}
    for passage in passages.to_pylist():
        shard = passage["shard"]
        text = passage["text"]
        offset = passage["offset"]
        if text not in spans_by_text:
            spans_by_text[text] = list(
                _split_by_match(text.split(), get_automaton(shard), window_size)
            )
        for start, stop, unmatched_text in spans_by_text[text]:
            yield passage | {
                "offset": offset + start,
                "stop": offset + stop,
                "text": unmatched_text,
            }


def _split_by_match(
    words: list[bytes], automaton: SuffixAutomaton, window_size: int
) -> Iterator[tuple[int, int, bytes | None]]:
    is_match = (
        np.array(automaton.matching_statistics(words)[window_size - 1 :]) >= window_size
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(is_match)).tolist(), len(is_match)]
    ):
        stop = end + window_size - 1
        yield start, stop, None if is_match[start] else b" ".join(words[start:stop])


def _remove_spans(docs: pa.RecordBatch) -> dict:
    word_counts, removed_spans, texts = [], [], []
    for text, spans in zip(
        docs["text"].cast(pa.binary()).to_pylist(), docs["spans"].to_pylist()
    ):
        words = text.split()
        retained_words = []
        merged_spans = []
        cursor = 0
        for start, stop in sorted(
            (span["offset"], span["stop"]) for span in spans or ()
        ):
            retained_words += words[cursor:start]
            if merged_spans and start <= cursor:
                start = merged_spans.pop()[0]
            cursor = max(cursor, stop)
            merged_spans.append((start, cursor))
        word_counts.append(len(words))
        removed_spans.append(merged_spans)
        texts.append(b" ".join(retained_words + words[cursor:]))
    return {
        "doc_id": docs["doc_id"],
        "n_words": word_counts,
        "n_removed": [
            sum(stop - start for start, stop in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "text": texts,
    }
