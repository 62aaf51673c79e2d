"""Predefined reports that apply each operator to a full table in a corpus directory.

Texts and spans are reported as SHA-256 digests, so that two runs are cheap to compare. Call the
operators directly to get the full texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from candlemill.llm.boilerplate import strip_boilerplate
from candlemill.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    Corpus,
    resolve_tokenizer_path,
)
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.pieces import encode_pieces
from candlemill.llm.secret_scan import GENERIC_KINDS, find_secrets
from candlemill.llm.simhash import cluster_near_duplicates
from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, score_toxicity
from candlemill.llm.url_filter import UrlRule, apply_url_rules
from candlemill.llm.vector_search import find_nearest_neighbours

SITE_RULES = (
    UrlRule.site("allow", "com", "/"),
    UrlRule.site("block", "example.com", "/en/"),
    UrlRule.site("allow", "www.example.com", "/en/"),
    UrlRule.site("block", "net", "/es/"),
    UrlRule.site("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word count within benchmark 10-grams and the items it matches."""
    corpus = Corpus(spark, sf_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of texts and labels from training."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents
    is_training = ~is_held_out()
    model = fit_toxicity(docs.filter(is_training), corpus.labels.filter(is_training))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(Corpus(spark, sf_dir).documents)
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and how much of it fits in 2,048 tokens."""
    return count_tokens(
        Corpus(spark, sf_dir).documents, resolve_tokenizer_path(WORD_TOKENIZER)
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ``vec_id`` divisible by 20."""
    embeddings = Corpus(spark, sf_dir).embeddings
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's generic secrets (counts by kind and a digest) and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    generic_names = [kind.name for kind in GENERIC_KINDS]
    return find_secrets(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        *[
            _array_size(filter_by_kind(name)).alias(f"n_{name}")
            for name in generic_names
        ],
        sha2(format_spans(filter_by_kind(*generic_names)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids, piece count and whether the text round-trips."""
    encoded_df = encode_pieces(
        Corpus(spark, sf_dir).documents, resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.withColumn("n_pieces", _array_size("piece_ids"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each page's host, path and longest ``SITE_RULES`` match. Allow unmatched pages."""
    return apply_url_rules(Corpus(spark, sf_dir).pages, SITE_RULES)


def stripped_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that appear on over 10% of its source site's pages."""
    return strip_boilerplate(Corpus(spark, sf_dir).documents, host="source")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages from earlier documents and hash the rest."""
    return remove_repeated_passages(Corpus(spark, sf_dir).documents).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
