"""Detect near-duplicate documents by exact, tiled comparison of SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). A *tile* holds
distinct fingerprints with the same popcount. Hamming distances between two tiles are computed with
XOR and popcount, skipping tile pairs whose popcounts differ by more than the radius.

Popcount pruning alone would leave a third of all pairs. Fingerprints within the radius must also
match on at least one of ``radius + 1`` bit bands, so they are sharded by band value before tiling.
The shard count scales with the corpus, keeping the work per fingerprint constant without missing
any matching pair.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from candlemill.llm.arrays import lengths_to_segment_ids, concat_ranges
from candlemill.llm.tasks import map_texts
from candlemill.llm.words import LOWERCASE_TABLE, Words
from candlemill.operators.components import find_connected_components
from candlemill.operators.skew import (
    replicate_per_salt,
    with_salt,
    find_hot_keys,
    lookup_join,
)
from candlemill.runtime import materialize, materialize_result

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SHARD_FINGERPRINTS = 8192

_SEED = 42
_CELL_KEYS = ["band", "shard", "ones"]
_PAIRS_PER_BATCH = 1 << 17


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words`` words
    is hashed with XXH64, including duplicates. Shorter text forms a single shingle, and null or
    blank text has fingerprint 0.
    """
    return map_texts(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        text,
        "long",
    )


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` for each row of ``docs_df``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``radius``. ``component_id`` is the smallest ID in the connected component, including the
    document's own. Null and blank texts are clustered normally, and long text is never truncated.

    Duplicate rows are preserved. A row with a null ID can connect other rows but never supplies the
    ``component_id``, which is null if all IDs in the component are null. Empty input yields empty
    output.
    """
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints_df), radius, shard_size)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Cluster a stored ``doc_id``/``fingerprint`` table. See :func:`cluster_near_duplicates`."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    fingerprints_df = fingerprints_df.select("doc_id", "fingerprint")
    components_df = materialize_result(
        lambda: _find_duplicate_components(fingerprints_df, radius, shard_size)
    )
    return lookup_join(
        fingerprints_df, components_df, ["fingerprint"], 16, "doc_id"
    ).select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from :func:`cluster_near_duplicates`.

    Rows with the same ID and text are deduplicated. Rows with the same ID but different text are
    kept or dropped together, and rows with a null ID are always kept.
    """
    keep_flags_df = materialize_result(
        lambda: cluster_near_duplicates(docs_df, shingle_words, radius)
        .filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(expr("doc_id = component_id")).alias("stays"), count("*").alias("n"))
        .filter("NOT stays OR n > 1")
        .drop("n")
    )
    rows_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    flagged_df = lookup_join(rows_df, keep_flags_df, ["doc_id"], 16, "text")
    deduped_df = flagged_df.filter(isnull("stays"))
    if not keep_flags_df.filter("stays").isEmpty():
        deduped_df = deduped_df.union(
            flagged_df.filter("stays").dropDuplicates(["doc_id", "text"])
        )
    return deduped_df.select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts, LOWERCASE_TABLE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    row_ids = lengths_to_segment_ids(shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = words.runs(starts, starts + shingle_lengths[row_ids])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Per-text histograms of byte values take 8 passes, versus 64 for counting individual bits.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(row_ids * 256 + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )


def _find_duplicate_components(
    fingerprints_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Map each duplicate or near-duplicate fingerprint to its component's minimum ID (``first_id``)."""
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
    )
    edges_df = _build_tile_pairs(
        distinct_df.select("fingerprint"), radius, shard_size
    ).mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "one long, other long"
    )
    roots_df = find_connected_components(edges_df, "one", "other")
    members_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members_df = materialize(members_df.join(distinct_df, "fingerprint"))
    min_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("first_id").alias("first_id"))
    )
    connected_df = lookup_join(
        members_df.drop("first_id"), min_ids_df, ["root"], 16, "fingerprint"
    )
    duplicates_df = connected_df.drop("root").unionByName(distinct_df.filter("n > 1"))
    return duplicates_df.groupBy("fingerprint").agg(F.min("first_id").alias("first_id"))


def _build_tile_pairs(
    distinct_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Pair each ``tile`` with each ``other`` in its shard whose popcount is 0 to ``radius`` higher."""
    num_shards = lit(distinct_df.count() // shard_size + 1)
    band_bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - (high - low))
        for low, high in pairwise(band_bounds)
    ]
    shard_ids = array(*[pmod(xxhash64(band), num_shards) for band in bands])
    cells_df = distinct_df.select(
        "*",
        posexplode(shard_ids).alias("band", "shard"),
        bit_count("fingerprint").alias("ones"),
    )

    # Large near-duplicate clusters cause skew, so salt the hot keys into multiple tiles.
    hot_keys_df = find_hot_keys(cells_df, _CELL_KEYS)
    tiles = with_salt(cells_df, _CELL_KEYS, hot_keys_df, "fingerprint").groupBy(
        *_CELL_KEYS, "_salt"
    )
    tiles = tiles.agg(collect_list("fingerprint").alias("tile"))
    candidates_df = tiles.select(
        "band",
        "shard",
        explode(sequence(col("ones") - radius, "ones")).alias("ones"),
        struct("ones", "_salt").alias("place"),
        col("tile").alias("other"),
    )
    pairs_df = replicate_per_salt(candidates_df, _CELL_KEYS, hot_keys_df).join(
        tiles.hint("merge"), [*_CELL_KEYS, "_salt"]
    )
    return pairs_df.filter(struct("ones", "_salt") <= col("place")).select(
        "tile", "other"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_edges(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            )
            for left_tile, right_tile in zip(batch["tile"], batch["other"])
        ]
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(edges))), ["one", "other"]
        )


def _find_edges(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) edge array that transitively connects all fingerprint pairs within ``radius``."""
    edges = np.empty((2, 0), np.int64)
    batch_size = _PAIRS_PER_BATCH // len(right_tile) + 1
    for start in range(0, len(left_tile), batch_size):
        diff_bits = (left_tile[start : start + batch_size, None] ^ right_tile).view(
            np.uint64
        )
        rows, columns = np.divmod(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius), len(right_tile)
        )
        matches = np.stack([left_tile[start + rows], right_tile[columns]])
        edges = np.hstack([edges, matches[:, matches[0] != matches[1]]])
        if edges.shape[1] > len(left_tile) + len(right_tile):
            edges = _build_spanning_forest(edges)
    return edges


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a graph to at most one edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
