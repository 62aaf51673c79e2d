"""Tests for the corpus pipeline. All toxic texts are synthetic."""

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from candlemill.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from candlemill.runtime import materialize
from tests.llm.corpora import to_multiset, make_docs_df, random_words
from tests.llm.test_decontamination import QUESTION, make_benchmark_df
from tests.llm.test_toxicity import make_labels_df, generate_text

CLEAN_TEXTS = {n: generate_text(n, False) for n in range(200)} | {
    200: " ".join(random_words(0, 100_000))
}
TOXIC_TEXTS = {n: generate_text(n, True) for n in range(300, 350)}
FOOTER = "\nAll rights reserved"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        docs_df = make_docs_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        labels = [
            (n, int(n in TOXIC_TEXTS)) for n in CLEAN_TEXTS | TOXIC_TEXTS if n % 2
        ]
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        make_labels_df(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
        make_benchmark_df(spark, [(1, QUESTION)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rows = [
        (n, text + FOOTER * (n % 3 == 0), "site")
        for n, text in (CLEAN_TEXTS | TOXIC_TEXTS).items()
    ]
    rows += [(400, CLEAN_TEXTS[0], "other"), (401, f"Quiz. {QUESTION}", None), rows[1]]
    rows += [(402, None, "site"), (403, "", "site"), (None, "no id", None)]
    corpus_dir = corpus(rows)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))

    ids = [to_multiset(df.select("doc_id")) for df in stage_dfs]
    dropped_ids = [
        sorted(n for (n,) in before - after) for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [sorted(TOXIC_TEXTS), [], [1, 400, 403], [401], []]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    decoded = {
        row.doc_id: reference.decode(row.piece_ids) for row in stage_dfs[-1].collect()
    }
    assert decoded == CLEAN_TEXTS | {402: "", None: "no id"}


def test_empty_corpus_returns_no_rows(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus([]))
    assert encoded_df.isEmpty()
    assert encoded_df.columns == ["doc_id", "piece_ids", "round_trips", "n_pieces"]
