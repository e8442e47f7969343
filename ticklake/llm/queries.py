"""Queries that run each corpus operator on a full table, returning digests instead of texts."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import capture_index, documents, language, pieces, toxicity, warc
from ticklake.llm.chat import rotate_perspectives
from ticklake.llm.decontamination import find_leaks
from ticklake.llm.likeness import SimilarityConfig
from ticklake.llm.near_dedup import near_duplicate_groups
from ticklake.llm.quality import judge_quality
from ticklake.llm.substring_dedup import remove_repeated_words
from ticklake.llm.suffix_dedup import remove_repeated_bytes
from ticklake.sources import scratch


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def defining_sql() -> dict[str, str]:
    """Return unoptimised DuckDB reference SQL, keyed by the name of the equivalent query."""
    sql_files = (resources.files("ticklake.llm") / "sql").iterdir()
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and return each document's counts and text digest."""
    cleaned = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    single_spaced = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(single_spaced, 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's counts and text digest."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, similarity=0.85)
    grouped = near_duplicate_groups(read_table(spark, data_dir, "documents"), config)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = pieces.round_trip(read_table(spark, data_dir, "documents"))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and list each URL's captures in order."""
    archive_dir = scratch.new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = capture_index.build_index(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return capture_index.with_capture_numbers(index).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number", "n_captures"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = documents.assign_fold(5) == 0
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest similarity."""
    docs_with_leaks = find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return docs_with_leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the filter decision from weighted rule votes."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = documents.assign_fold(3) == 1
    predictions = language.predict(docs, language.fit(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each conversation into one training example per participant."""
    examples = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return examples.withColumn("n_turns", F.size("messages")).drop("messages")
