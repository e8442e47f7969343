"""Corpus preprocessing: toxicity filtering, two deduplication steps, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages handle edge cases the same way:
columns not in `COLUMNS` are dropped, nulls pass through, null text is treated as empty, long texts
are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import pieces, toxicity
from ticklake.llm.decontamination import find_leaks
from ticklake.llm.near_dedup import drop_near_duplicates
from ticklake.llm.queries import read_table
from ticklake.llm.suffix_dedup import remove_repeated_bytes
from ticklake.session import create_job_session
from ticklake.sources import scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop flagged documents."""
    docs = _select_corpus_columns(docs)
    model = toxicity.fit(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.score(docs, model).filter("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest-id row of each group."""
    return drop_near_duplicates(_select_corpus_columns(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become blank.

    Documents without duplicate substrings are unchanged; ``n_chars`` is recomputed for the rest.
    """
    docs = _select_corpus_columns(docs)
    deduped_df = remove_repeated_bytes(docs, min_bytes=200, whole_characters=True)
    is_modified = F.col("n_removed") > 0
    remaining_text = F.col("kept_bytes").cast("string")
    column_updates = {
        name: F.when(is_modified, value).otherwise(F.col(name))
        for name, value in (
            ("text", remaining_text),
            ("n_chars", F.length(remaining_text)),
        )
        if name in docs.columns
    }
    return (
        deduped_df.filter(~is_modified | remaining_text.rlike(r"\S"))
        .withColumns(column_updates)
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    docs = _select_corpus_columns(docs)
    leaks_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return leaks_df.filter("NOT contaminated").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, the token count, and a flag for whether decoding reproduces the text."""
    decoded_df = pieces.round_trip(_select_corpus_columns(docs))
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded_df.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch.staging(spark, "corpus") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch.materialize(last_stage(spark, docs, sf_dir), last_name)


def _select_corpus_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in COLUMNS if name in docs.columns))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(create_job_session("corpus-pipeline"), tables).write.parquet(output)
