"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.schemas import LONG, STRING, schema
from tests.builders import make_df

DOCUMENTS = schema(doc_id=LONG, text=STRING, source=STRING)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "hits",
        "digest",
        "fingerprint",
        "component_id",
        "stays",
        "host",
        "lines",
        "kept",
    ),
    *(
        "template",
        "score",
        "n_words",
        "n_tokens",
        "version",
        "offset",
        "spans",
        "secrets",
        "rule",
    ),
    *(
        "verdict",
        "path",
        "partition",
        "rank",
        "query_id",
        "piece_ids",
        "positive",
        "_salt",
        "a.b",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("other").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build (id, text[, source]) documents with conflicting columns, in up to three partitions."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS, rows).coalesce(3))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids to ``texts`` and append null and blank texts, a duplicate and a null-id row."""
    rows = list(enumerate([*texts, None, "", " \n\t"], 1))
    return [*rows, rows[0], (None, rows[1][1])]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def random_texts(fragments: Sequence[str], count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, converting lists and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
