"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode a corpus.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark. All stages except the last preserve the schema of ``documents``.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from candlemill.llm.boilerplate import strip_boilerplate_from_pages
from candlemill.llm.corpus import PIECE_MODEL, Corpus, resolve_tokenizer_path
from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.pieces import encode_pieces
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from candlemill.runtime import (
    materialize_result,
    release_materialized,
    create_session_builder,
)


def reject_toxic(spark: SparkSession, docs_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Fit a toxicity model and drop the documents it flags. Keep all if none is labeled toxic."""
    is_training = ~is_held_out()
    labels_df = Corpus(spark, corpus_dir).labels.filter(is_training)
    return drop_toxic(docs_df, fit_toxicity(docs_df.filter(is_training), labels_df))


def strip_site_lines(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove per-source boilerplate and recompute ``n_chars``. Documents left empty are kept."""
    stripped_df = strip_boilerplate_from_pages(docs_df, host="source")
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs_df)


def reject_contaminated(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs_df, Corpus(spark, corpus_dir).benchmark)


def encode(spark: SparkSession, docs_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize into ``piece_ids`` with a round-trip check. Null or empty text yields no tokens."""
    encoded_df = encode_pieces(docs_df, resolve_tokenizer_path(PIECE_MODEL))
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_site_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", reject_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. Empty input produces empty output.

    Each stage's output is materialized to shared scratch storage, so losing an executor only reruns
    its in-flight tasks. Intermediate output is deleted once the next stage's output is written.
    """
    docs_df = Corpus(spark, corpus_dir).documents
    for _, stage in STAGES:
        result_df = materialize_result(partial(stage, spark, docs_df, corpus_dir))
        release_materialized(docs_df)
        docs_df = result_df
    return docs_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(create_session_builder().getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
