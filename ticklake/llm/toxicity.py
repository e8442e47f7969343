"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. A window is
flagged if the toxic dictionary compresses it both well and better than the ordinary one, using
thresholds calibrated on labelled documents. A document is scored by its most flagged passage, so
toxic content is not diluted in a long text.

Most of a toxic document is ordinary language. The toxic dictionary is therefore trained only on
discriminative windows, and the ordinary one on non-toxic windows that resemble them.
Counts are also aggregated by stem, since each inflected form may be too rare to be significant.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents
from ticklake.llm.batches import (
    apply_text_kernel,
    apply_text_kernel_with_setup,
    chunk_by_text_size,
)
from ticklake.llm.kernels.compression import (
    CompressionScorer,
    train_dictionary,
    extract_windows,
)
from ticklake.llm.kernels.shingles import ShingleSets
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import scratch

PASSAGE_WINDOWS = 200
DICTIONARY_WINDOWS = 4096

# A discriminative window must be over this many times as likely in toxic documents as in ordinary ones.
_MIN_LIFT = 12
_STEM_BYTES = range(4, 9)
_TEXT_BATCH_BYTES = 2 * 1024**2
_WINDOW_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the thresholds for flagging a window, and weights for `_features`."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_length: int
    min_saving: int
    weights: tuple[float, ...] = ()


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents, using the ``toxic`` column of ``labels``.

    Null labels and IDs are ignored, and conflicting labels resolve to toxic. Unless both classes
    have examples, the model learns nothing and gives every text the same score.
    """
    with scratch.staging(docs.sparkSession, "toxicity") as stage:
        examples = _select_training_examples(docs, labels, max_examples, stage)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        counts = examples.mapInArrow(
            _count_document_frequencies, "window binary, toxic long, ordinary long"
        )
        totals = (F.sum(label).alias(label) for label in ("toxic", "ordinary"))
        vocabulary = stage(counts.groupBy("window").agg(*totals))

        llr = _log_likelihood_ratio(
            class_counts.get(True, 0), class_counts.get(False, 0)
        )
        # Correct for multiple comparisons: some windows would pass a lower threshold by chance.
        llr_threshold = max(math.log1p(vocabulary.count()) - 2, 3)
        # Stems need a stricter threshold: each selects many windows and counts a document once per form.
        vocabulary = stage(
            _with_discriminative_stems(vocabulary, llr > 2 * llr_threshold)
        )
        is_discriminative = llr > F.when(F.col("has_telling_stem"), 0).otherwise(
            llr_threshold
        )
        toxic_dict = _train_compression_dictionary(
            vocabulary.filter(is_discriminative), -llr
        )
        window_stats = stage(
            vocabulary.withColumn("length", _compressed_length(toxic_dict))
        )
        sort_key = F.col("length") - F.length("window") / 2 - F.log1p("ordinary")
        # Hold out windows seen only once as a proxy for unseen ones when fitting the thresholds.
        is_repeated = F.col("toxic") + F.col("ordinary") > 1
        ordinary_dict = _train_compression_dictionary(
            window_stats.filter(~is_discriminative & is_repeated), sort_key
        )

        saving = _compressed_length(ordinary_dict) - F.col("length")
        model = ToxicityModel(
            toxic_dict,
            ordinary_dict,
            *_fit_thresholds(window_stats.withColumn("saving", saving)),
        )
        passages = examples.select("toxic", _most_flagged_passage(model).alias("worst"))
        return replace(model, weights=_fit_calibration_weights(passages))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

    The score depends only on the text. Null or empty text scores like text with no flagged windows.
    """
    passage_col = documents.temp_column_name()
    terms = (
        weight * value
        for weight, value in zip(model.weights, _features(F.col(passage_col)))
    )
    scored = docs.withColumn(passage_col, _most_flagged_passage(model))
    scored = scored.withColumn("score", 1 / (1 + F.exp(-sum(terms)))).drop(passage_col)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, stage: scratch.Stage
) -> DataFrame:
    """Sample labelled texts, dropping near-duplicates, which would make all their words look discriminative."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(ShingleSets.of(texts, 5).signatures(1).ravel())

    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first so that each task does not send ``limit`` rows to the final top-k task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    sample = (
        doc_labels.filter(sample_key * doc_labels.count() < 2 * limit)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", documents.valid_text().alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id")
    minhash = apply_text_kernel(compute_minhash, "long", F.col("text"))
    labelled = stage(labelled.withColumn("family", minhash))
    representatives = labelled.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return labelled.join(
        F.broadcast(representatives.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and ordinary documents containing each window, per batch."""
    for batch in chunk_by_text_size(batches, _TEXT_BATCH_BYTES):
        windows, offsets = extract_windows(batch["text"])
        vocab_size = max(len(windows.dictionary), 1)
        pairs = np.sort(
            ragged.sequence_indices(np.diff(offsets)) * vocab_size
            + windows.indices.to_numpy()
        )
        doc_indices, window_ids = np.divmod(
            pairs[ragged.find_runs(pairs)[0]], vocab_size
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        count = partial(np.bincount, minlength=len(windows.dictionary))
        counts = {
            "toxic": count(window_ids[is_toxic]),
            "ordinary": count(window_ids[~is_toxic]),
        }
        yield pa.record_batch({"window": windows.dictionary} | counts)


def _log_likelihood_ratio(n_toxic_docs: int, n_ordinary_docs: int) -> Column:
    """Return the log-likelihood ratio against a window being equally frequent in both classes."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    pooled_rate = F.try_divide(toxic + ordinary, F.lit(n_toxic_docs + n_ordinary_docs))
    llr = sum(
        F.coalesce(
            observed * F.log(F.try_divide(observed, pooled_rate * n_docs)), F.lit(0)
        )
        for observed, n_docs in ((toxic, n_toxic_docs), (ordinary, n_ordinary_docs))
    )
    return F.when(
        toxic * n_ordinary_docs > ordinary * n_toxic_docs * _MIN_LIFT, llr
    ).otherwise(0)


def _with_discriminative_stems(
    vocabulary: DataFrame, is_significant: Column
) -> DataFrame:
    """Add ``has_telling_stem``: whether any stem of the window has significant pooled counts."""
    stems = F.array_distinct(
        F.array(*(F.substring("window", 1, size) for size in _STEM_BYTES))
    )
    forms = vocabulary.withColumn("stem", F.explode(stems))
    stem_counts = aggregate_for_skew_join(
        forms, ["stem"], toxic=F.sum("toxic"), ordinary=F.sum("ordinary")
    )
    matched = (
        forms.join(stem_counts.filter(is_significant), "stem", "left_semi")
        .select("window")
        .distinct()
    )
    flagged = vocabulary.join(
        matched.withColumn("has_telling_stem", F.lit(True)), "window", "left"
    )
    return flagged.fillna({"has_telling_stem": False})


def _train_compression_dictionary(vocabulary: DataFrame, sort_key: Column) -> bytes:
    top_windows = (
        vocabulary.orderBy(sort_key, "window")
        .limit(DICTIONARY_WINDOWS)
        .select("window")
    )
    return train_dictionary([bytes(row.window) for row in top_windows.collect()])


def _compressed_length(dictionary: bytes) -> Column:
    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        scorer = CompressionScorer(dictionary)
        return lambda windows: pa.array(scorer.lengths(windows.to_pylist()))

    return apply_text_kernel_with_setup(make_kernel, "int", F.col("window"))


def _fit_thresholds(window_stats: DataFrame) -> tuple[int, int]:
    """Find the length and saving thresholds that maximize toxic minus ordinary counts of flagged windows."""
    gain = F.sum(F.col("toxic") - F.col("ordinary"))
    gain_rows = (
        window_stats.filter("saving > 0")
        .groupBy("length", "saving")
        .agg(gain)
        .collect()
    )
    lengths, savings, gains = np.array(gain_rows, np.int64).reshape(-1, 3).T

    def total_gain(thresholds: tuple[int, int]) -> int:
        return gains[(lengths <= thresholds[0]) & (savings >= thresholds[1])].sum()

    candidates = sorted(
        {(int(length), int(saving)) for length in lengths for saving in set(savings)}
    )
    return max([(0, 1), *candidates], key=total_gain)


def _most_flagged_passage(model: ToxicityModel) -> Column:
    """Return the highest ``flagged`` window count of any passage, and the passage length in ``windows``."""

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _compute_peak_flag_counts, flags_of=_make_window_classifier(model)
        )

    text = documents.valid_text()
    return apply_text_kernel_with_setup(
        make_kernel, "flagged long, windows long", text, limit=_TEXT_BATCH_BYTES
    )


def _make_window_classifier(
    model: ToxicityModel,
) -> Callable[[list[bytes]], np.ndarray]:
    toxic = CompressionScorer(model.toxic_dictionary)
    ordinary = CompressionScorer(model.ordinary_dictionary)
    cache: dict[bytes, bool] = {}

    def classify_windows(windows: list[bytes]) -> np.ndarray:
        if len(cache) > _WINDOW_CACHE_SIZE:
            cache.clear()
        uncached = [window for window in windows if window not in cache]
        lengths = toxic.lengths(uncached)
        candidate_indices = np.flatnonzero(lengths <= model.max_length)
        savings = (
            ordinary.lengths([uncached[i] for i in candidate_indices])
            - lengths[candidate_indices]
        )
        cache.update(dict.fromkeys(uncached, False))
        cache.update(
            (uncached[i], True) for i in candidate_indices[savings >= model.min_saving]
        )
        return np.fromiter(map(cache.get, windows), bool)

    return classify_windows


def _compute_peak_flag_counts(
    texts: pa.Array, flags_of: Callable[[list[bytes]], np.ndarray]
) -> pa.StructArray:
    windows, offsets = extract_windows(texts)
    flagged = np.flatnonzero(
        flags_of(windows.dictionary.to_pylist())[windows.indices.to_numpy()]
    )
    doc_indices = ragged.sequence_index_at(offsets, flagged)
    passage_ends = np.minimum(flagged + PASSAGE_WINDOWS, offsets[doc_indices + 1])
    peaks = np.zeros(len(texts), np.int64)
    np.maximum.at(
        peaks,
        doc_indices,
        np.searchsorted(flagged, passage_ends) - np.arange(len(flagged)),
    )
    return ragged.to_struct_array(
        flagged=peaks, windows=np.minimum(np.diff(offsets), PASSAGE_WINDOWS)
    )


def _features(passage: Column) -> list[Column]:
    flags_per_passage = (
        PASSAGE_WINDOWS * passage["flagged"] / F.greatest(passage["windows"], F.lit(1))
    )
    return [F.lit(1.0), F.log1p(passage["flagged"]), F.log1p(flags_per_passage)]


def _fit_calibration_weights(passages: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method on examples grouped by passage statistics and label."""
    groups = passages.groupBy("worst", "toxic").count()
    training_df = groups.select(
        "count", F.col("toxic").cast("int"), *_features(F.col("worst"))
    )
    matrix = np.array(sorted(training_df.collect()), float).reshape(
        -1, len(training_df.columns)
    )
    counts = matrix[:, 0]
    targets = matrix[:, 1]
    features = matrix[:, 2:]
    l2_penalty = 0.5
    prior = np.array([-2.0, 0.0, 0.0])
    weights = np.zeros(len(prior))
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probabilities - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
