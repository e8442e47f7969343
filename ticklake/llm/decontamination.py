"""Detect benchmark contamination in training documents.

Every item-sized window of every document gets a SimHash fingerprint. A multi-index over Hamming
blocks returns all items within a radius, and each candidate is then verified by exact weighted
similarity. The benchmark is broadcast, so the corpus is never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents
from ticklake.llm.batches import apply_text_kernel, apply_text_kernel_with_setup
from ticklake.llm.kernels.item_search import ItemSearch, shingle_sequences
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import scratch

_LEAKS_TYPE = "array<struct<item_id: long, first_word: long, similarity: double>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for detecting benchmark leaks.

    Matching ignores case and punctuation. Fingerprints may differ in up to ``radius`` of 64 bits,
    and the weighted Jaccard similarity of the shingles must be at least ``similarity``. Items
    shorter than ``min_words`` are skipped because they would match by chance. Benchmarks with more
    than ``shingles_per_pass`` shingles are searched in multiple passes to limit the broadcast size.

    Each window is compared with about 1% of the benchmark's fingerprints at a radius of 11, 0.1%
    at 7 and 0.01% at 3. Exact matches are found at any radius.
    """

    shingle_words: int = 2
    radius: int = 11
    similarity: float = 0.6
    min_words: int = 5
    shingles_per_pass: int = 200_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the best window for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. A shingle that occurs in ``k`` of its ``n`` distinct
    texts gets the IDF weight ``log(1 + n / k)``, which downweights templates shared by many items.
    Window shingles absent from the item get the maximum weight. Duplicate items count once, and
    null ids are reported as null. Null or empty texts on either side never match.
    """
    items = scratch.materialize(_shingle_benchmark(benchmark, sensitivity), "benchmark")
    num_distinct_texts, num_shingles = items.agg(
        F.count_distinct("shingles"), F.sum(F.size("shingles"))
    ).first()
    num_passes = math.ceil((num_shingles or 0) / sensitivity.shingles_per_pass)
    weighted = scratch.materialize(
        _with_weights(items, num_distinct_texts), "benchmark"
    )

    leaks = F.array().cast(_LEAKS_TYPE)
    for pass_index in range(num_passes):
        if pass_index:
            docs = scratch.materialize(docs.withColumn("leaks", leaks), "leaks")
            leaks = F.col("leaks")
        shard = weighted.filter(
            F.pmod(F.xxhash64("item_id", "shingles"), num_passes) == pass_index
        )
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard.toArrow())
        kernel_factory = partial(
            _build_search_kernel,
            broadcast_shard,
            math.log1p(num_distinct_texts),
            sensitivity,
        )
        leaks = F.concat(
            leaks,
            apply_text_kernel_with_setup(
                kernel_factory, _LEAKS_TYPE, documents.valid_text()
            ),
        )
    with_leaks = docs.withColumn("leaks", F.sort_array(leaks))
    return with_leaks.withColumn("contaminated", F.size("leaks") > 0)


def _shingle_benchmark(benchmark: DataFrame, sensitivity: LeakThresholds) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> pa.ListArray:
        shingles, offsets = shingle_sequences(texts, sensitivity.shingle_words)
        return ragged.to_list_array(offsets, shingles.view(np.int64))

    shingles = apply_text_kernel(shingle_texts, "array<long>", documents.valid_text())
    items = benchmark.select(F.col("item_id").cast("long"), shingles.alias("shingles"))
    min_shingles = max(sensitivity.min_words - sensitivity.shingle_words + 1, 1)
    return items.filter(F.size("shingles") >= min_shingles).distinct()


def _with_weights(items: DataFrame, num_distinct_texts: int) -> DataFrame:
    content_hash = F.xxhash64("shingles").alias("content")
    exploded = items.select(
        "item_id", content_hash, F.posexplode("shingles").alias("at", "shingle")
    )
    postings = exploded.select("shingle", "content").distinct()
    weights = aggregate_for_skew_join(
        postings, ["shingle"], weight=F.log1p(num_distinct_texts / F.count("*"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("at", "shingle", "weight")))
    by_item = exploded.join(weights, "shingle").groupBy("item_id", "content")
    return by_item.agg(
        ordered["shingle"].alias("shingles"), ordered["weight"].alias("weights")
    )


def _build_search_kernel(
    shared: Broadcast, unseen_weight: float, sensitivity: LeakThresholds
) -> Callable[[pa.Array], pa.ListArray]:
    item_ids, sequences, weights = (
        shared.value[name].combine_chunks()
        for name in ("item_id", "shingles", "weights")
    )
    search = ItemSearch(
        sequences.flatten().to_numpy().view(np.uint64),
        ragged.lengths_to_offsets(sequences.value_lengths().to_numpy()),
        weights.flatten().to_numpy(),
        unseen_weight,
        sensitivity.radius,
    )

    def detect_leaks(texts: pa.Array) -> pa.ListArray:
        matches = search.matches(*shingle_sequences(texts, sensitivity.shingle_words))
        is_leak = matches[-1] >= sensitivity.similarity
        text_indices, item_indices, starts, similarities = (
            values[is_leak] for values in matches
        )
        leaks = ragged.to_struct_array(
            item_id=item_ids.take(item_indices),
            first_word=starts,
            similarity=similarities,
        )
        return ragged.to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), leaks
        )

    return detect_leaks
