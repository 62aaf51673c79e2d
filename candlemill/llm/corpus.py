"""Corpus table readers and tokenizer path resolution."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Resolve a file in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or dataset per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text``, ``lang``, ``source`` (the site) and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for annotated documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")
