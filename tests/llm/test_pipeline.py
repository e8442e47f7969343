"""End-to-end pipeline tests on the sample corpus, with a test case injected for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from ticklake.llm.queries import read_table


def make_documents_df(spark, rows):
    metadata_columns = {"lang": F.lit(None).cast("string"), "source": F.lit("test")}
    docs = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA).withColumns(
        metadata_columns
    )
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_pipeline_applies_every_stage(spark, market_dir, tmp_path):
    benchmark_text = (
        read_table(spark, market_dir, "benchmark")
        .orderBy(F.length("text"))
        .first()
        .text
    )
    clean_text = corpora.generate_text(300, 1)
    passage = corpora.generate_text(60, 2)
    # Synthetic test documents.
    injected_docs = {
        -1: f"{corpora.generate_text(90, 3)} stupid idiot, worthless trash",
        -3: clean_text,
        -2: corpora.replace_random_words(clean_text, 2, 4),
        -4: f"{corpora.generate_text(200, 5)}<{passage}>",
        -5: f"[{passage}]{corpora.generate_text(200, 6)}",
        -6: f"{corpora.generate_text(200, 7)} {benchmark_text}",
    }
    docs = read_table(spark, market_dir, "documents").union(
        make_documents_df(spark, injected_docs.items())
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, market_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")

    results = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in results if row.doc_id < 0} == {
        -3: clean_text,
        -4: f"{corpora.generate_text(200, 5)}<>",
        -5: f"[]{corpora.generate_text(200, 6)}",
    }
    assert len(results) > 700
    assert all(row.round_trips and row.n_chars == len(row.text) for row in results)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_input(spark, market_dir, name, stage):
    conflicting_columns = dict.fromkeys(
        ["predicted", "kept", "n_removed", "contaminated", "ids"], F.lit("x")
    )
    docs = make_documents_df(spark, corpora.edge_case_rows()).withColumns(
        conflicting_columns
    )
    result_df = stage(spark, docs, market_dir)
    added_columns = (
        ["ids", "n_tokens", "round_trips"] if name == "sentencepiece" else []
    )
    assert result_df.columns == [*corpus_pipeline.COLUMNS, *added_columns]
    passthrough_rows = [
        row for row in corpora.edge_case_rows() if row[0] not in (9006, 9012)
    ]
    assert set(passthrough_rows) <= {
        (row.doc_id, row.text) for row in result_df.collect()
    }
    assert stage(spark, docs.limit(0), market_dir).collect() == []
