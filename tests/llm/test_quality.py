"""Test text metrics against a plain Python reference and the label model against known accuracies."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpora
from ticklake.llm import quality, queries


def brute_force_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    texts = [
        "a a a a",
        "a a a",
        "a b",
        "x\n\n \n \nx\nx\r\n x",
        "#*$%&|<>@ <b>",
        "a b c d a b c",
    ]
    rows = (
        corpora.rows_with_duplicates()
        + corpora.edge_case_rows()
        + list(enumerate(texts, 500))
    )
    quality_df = quality.judge_quality(
        spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = quality_df.select("doc_id", *metric_columns, "base_failed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    predicted_good = (rng.random((50_000, 5)) < accuracies) == is_good[:, None]
    votes = np.where(predicted_good, quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    fitted_params = quality.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    model = quality.LabelModel(quality.RULES[:5], *fitted_params)
    assert model.priors[1] == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_labels(spark, market_dir):
    labels_df = queries.read_table(spark, market_dir, "labels")
    quality_df = queries.quality_rules(spark, market_dir).filter("NOT base_failed")
    predictions_df = quality_df.selectExpr("doc_id", "int(kept) AS kept").join(
        labels_df, "doc_id"
    )
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_single_failed_rule_does_not_reject_document(spark, market_dir):
    sentences = (
        f"The {corpora.generate_text(6, n)} of {10**11 + n} is in." for n in range(20)
    )
    numeric_df = spark.createDataFrame(
        [(-1, " ".join(sentences))], corpora.DOCUMENT_SCHEMA
    )
    docs_df = numeric_df.union(
        queries.read_table(spark, market_dir, "documents").select(numeric_df.columns)
    )
    strict_rule = quality.LabelingRule("no_digits", "n_digits", (0, 0), (0, 0))
    quality_df = quality.judge_quality(docs_df, [*quality.RULES, strict_rule])
    assert quality_df.filter("doc_id = -1").first().kept
