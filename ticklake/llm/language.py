"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained on a sample using
follow-the-regularised-leader (FTRL) with an elastic net penalty: in each epoch, tasks train on
their own shards starting from the broadcast state, and Spark averages their deltas. Scores are then
calibrated by temperature scaling on a holdout set.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import ragged
from ticklake.llm import documents
from ticklake.llm.batches import apply_text_kernel, chunk_by_text_size
from ticklake.llm.kernels.ftrl import Ftrl, log_softmax
from ticklake.llm.kernels.ngrams import FEATURES, SparseRows, count_ngrams
from ticklake.sources import scratch

UNDETERMINED = "und"

# Limits the broadcast size: the training state takes 1 MB per language.
MAX_LANGUAGES = 256

_DELTA_SCHEMA = "cell long, change double"
_EXAMPLES_PER_SHARD = 1000
_CALIBRATE_ONE_IN = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier: ``weights[language, feature]``, feature ``idf`` and ``temperature``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def fit(
    docs: DataFrame,
    examples_per_language: int = 4000,
    epochs: int = 3,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Weights are fitted on a hash-based sample of up to roughly ``examples_per_language`` texts per
    language. The sample is deduplicated.
    """
    labelled = docs.select("lang", documents.valid_text().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    if not lang_counts:
        return LanguageModel([], idf, np.zeros((0, FEATURES), np.float32), 1.0)

    sc = docs.sparkSession.sparkContext
    vectorize = partial(_vectorize_batches, idf=sc.broadcast(idf))
    expected_examples = sum(
        min(count, examples_per_language) for count in lang_counts.values()
    )
    n_shards = math.ceil(expected_examples / _EXAMPLES_PER_SHARD)
    with scratch.staging(docs.sparkSession, "language") as stage:
        examples = stage(_sample_examples(labelled, lang_counts, examples_per_language))
        is_holdout = _is_holdout(lang_counts)
        state = np.zeros((2, FEATURES, len(lang_counts)), np.float32)
        for epoch in range(epochs):
            state_bc = sc.broadcast(state)
            train = partial(
                _compute_state_deltas,
                state=state_bc,
                vectors=vectorize,
                learner=learner,
            )
            deltas = _shuffle_into_shards(
                examples.filter(~is_holdout), n_shards, epoch
            ).mapInArrow(train, _DELTA_SCHEMA)
            state = state + _sum_deltas(stage(deltas), state.shape) / n_shards
            state_bc.unpersist()
        weights = np.ascontiguousarray(learner.weights(state).T)
        temperature = _fit_temperature(
            examples.filter(is_holdout), vectorize, sc.broadcast(weights)
        )
    return LanguageModel(list(lang_counts), idf, weights, temperature)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    Texts that are null or have no letters get `UNDETERMINED` with a score of zero, as do all texts
    if the model has no languages. Ties go to the language that sorts first.
    """
    defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not model.languages:
        return docs.withColumns(defaults)
    languages = pa.array(model.languages)
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast((model.idf, model.weights / model.temperature))

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        idf, weights = model_bc.value
        probs = np.exp(
            log_softmax(count_ngrams(texts).tf_idf(idf).times(weights).astype(float))
        )
        return ragged.to_struct_array(
            lang_pred=languages.take(probs.argmax(1)), score=probs.max(1)
        )

    text = documents.valid_text()
    prediction = apply_text_kernel(
        predict_batch, "lang_pred string, score double", text
    )
    has_letter = text.rlike(r"\p{L}")
    return documents.with_struct_fields(docs, prediction).withColumns(
        {
            name: F.when(has_letter, F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in chunk_by_text_size(batches):
            np.add.at(doc_freqs, count_ngrams(batch["text"]).features, 1)
        feature_ids = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"cell": feature_ids, "change": doc_freqs[feature_ids].astype(float)}
        )

    doc_freqs = _sum_deltas(
        labelled.select("text").mapInArrow(count_doc_freqs, _DELTA_SCHEMA), (FEATURES,)
    )
    return 1 + np.log((1 + n_docs) / (1 + doc_freqs))


def _sum_deltas(deltas: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the sparse per-task deltas into a dense array of the given shape."""
    totals = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    summed = np.zeros(shape, np.float32)
    summed.ravel()[totals["cell"].to_numpy()] = totals["change"].to_numpy()
    return summed


def _sample_examples(
    labelled: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Take a stratified sample, stored as text because the feature vectors are much larger."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
    hashed = labelled.select(
        "text", label.alias("label"), F.xxhash64("text").alias("lot")
    )
    sample_rate = F.lit([limit / count for count in lang_counts.values()])[
        F.col("label")
    ]
    return hashed.filter(F.pmod("lot", F.lit(2**53)) < sample_rate * 2**53).distinct()


def _vectorize_batches(
    batches: Iterable[pa.RecordBatch], idf: Broadcast
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    for batch in chunk_by_text_size(batches):
        yield count_ngrams(batch["text"]).tf_idf(idf.value), batch["label"].to_numpy()


def _is_holdout(lang_counts: dict[str, int]) -> Column:
    """Flag calibration holdout rows. Languages with very few examples keep all for training."""
    has_enough = F.lit(
        [count >= 2 * _CALIBRATE_ONE_IN for count in lang_counts.values()]
    )[F.col("label")]
    return has_enough & (F.hash("lot") % _CALIBRATE_ONE_IN == 0)


def _shuffle_into_shards(examples: DataFrame, n_shards: int, epoch: int) -> DataFrame:
    """Shuffle examples deterministically into one partition per shard, seeded by the epoch."""
    sort_key = F.xxhash64("lot", "label", F.lit(epoch))
    shard_id = F.pmod(sort_key, F.lit(n_shards)).cast("int")
    return examples.repartitionById(n_shards, shard_id).sortWithinPartitions(sort_key)


def _compute_state_deltas(
    batches: Iterator[pa.RecordBatch],
    state: Broadcast,
    vectors: Callable,
    learner: Ftrl,
) -> Iterator[pa.RecordBatch]:
    local_state = state.value.copy()
    for features, labels in vectors(batches):
        learner.learn(local_state, features, labels)
    local_state -= state.value
    indices = np.flatnonzero(local_state)
    yield pa.record_batch(
        {"cell": indices, "change": local_state.ravel()[indices].astype(float)}
    )


def _fit_temperature(
    examples: DataFrame, vectors: Callable, weights: Broadcast
) -> float:
    """Return the temperature that minimises log loss.

    As in Platt scaling, the targets are smoothed by assuming one extra error, so that an
    error-free sample does not produce overconfident probabilities.
    """
    n_examples = examples.count()
    smoothing = 1 / (n_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, labels in vectors(batches):
            logits = features.times(weights.value)
            targets = np.full(logits.shape, smoothing / logits.shape[1])
            targets[np.arange(len(labels)), labels] += 1 - smoothing
            loss = [-(targets * log_softmax(logits / t)).sum() for t in _TEMPERATURES]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    batch_losses = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = dict(
        sorted(batch_losses.groupBy("temperature").sum("loss").collect())
    )
    return min(total_losses, key=total_losses.get, default=1.0)
