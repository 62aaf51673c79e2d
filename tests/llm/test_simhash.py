import random

import numpy as np
import pytest
import xxhash

from candlemill.llm import simhash
from candlemill.schemas import LONG, schema
from tests.builders import make_df
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    random_words,
    with_edge_case_rows,
)

FINGERPRINT_SCHEMA = schema(doc_id=LONG, fingerprint=LONG)
LONG_TEXT = " ".join(random_words(0, 40_000))
ROWS = with_edge_case_rows(
    ["One two THREE four", "É x", "one\ttwo  three four\n", "é X", LONG_TEXT]
)
ROWS += [(20, LONG_TEXT + " more"), (21, "a a a a b")]


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def brute_force_clusters(fingerprints, radius):
    for doc_id, fingerprint in fingerprints:
        component = [fingerprint]
        for member in component:
            neighbours = {
                other
                for _, other in fingerprints
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            component += neighbours - set(component)
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in component and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def test_edge_case_fingerprints_and_clusters_match_brute_force(spark):
    clusters_df = simhash.cluster_near_duplicates(
        make_docs_df(spark, [*ROWS, (None, "all alone")])
    )
    fingerprints = [
        (doc_id, plain_fingerprint(text))
        for doc_id, text in [*ROWS, (None, "all alone")]
    ]
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(fingerprints, 2)
    )


def test_transitive_and_dense_clusters_match_brute_force(spark, either_plan):
    rng, values = random.Random(1), [0, 3, 7 << 61, 2**64 - 1, 2**63 - 1]
    for _ in range(12):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    values += [values[-1] ^ 1 << bit for bit in range(40)] + values[-1:] * 40
    rng.shuffle(values)
    fingerprints = list(enumerate(map(signed, values)))
    clusters_df = simhash.cluster_fingerprints(
        make_df(spark, FINGERPRINT_SCHEMA, fingerprints), shard_size=16
    )
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(fingerprints, 2)
    )


@pytest.mark.parametrize("radius", [0, 2])
def test_prunes_tile_pairs_whose_popcount_difference_exceeds_radius(spark, radius):
    fingerprints_df = make_df(
        spark, schema(fingerprint=LONG), [(2**popcount - 1,) for popcount in range(8)]
    )
    pairs = simhash._build_tile_pairs(fingerprints_df, radius, shard_size=100).collect()
    popcount_diffs = {
        right[0].bit_count() - left[0].bit_count() for left, right in pairs
    }
    assert popcount_diffs == set(range(radius + 1))


def test_dense_cluster_yields_only_spanning_tree_edges():
    tile = np.arange(1024)
    assert simhash._find_edges(tile, tile, 2).shape == (2, 1023)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = make_docs_df(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id IN (1, 2, 4, 5, 6, 21)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
