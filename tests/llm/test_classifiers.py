"""Tests for toxicity and language classifier accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from ticklake.llm import documents, language, queries, toxicity
from ticklake.llm.kernels.ftrl import Ftrl
from ticklake.llm.kernels.ngrams import FEATURES, count_ngrams

# Synthetic insults used as toxic vocabulary.
INSULTS = "grumbleworth", "snorkface", "blatherwick"


def test_held_out_toxicity_false_positive_rate_and_recall(spark, market_dir):
    labels = queries.read_table(spark, market_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, market_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] >= 0.8


def test_flags_toxicity_at_end_of_long_text_but_not_similar_words(spark):
    toxic_phrase = " ".join(INSULTS)
    rows = [
        (n, corpora.generate_text(80, n) + f" {toxic_phrase}" * (n % 5 == 0))
        for n in range(150)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
    ]
    model = toxicity.fit(
        spark.createDataFrame(rows + corpora.edge_case_rows(), corpora.DOCUMENT_SCHEMA),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    long_text = corpora.generate_text(30_000, 999)
    test_texts = [
        f"{long_text} “{toxic_phrase.upper()}!”",
        long_text,
        "grumble worthy snorkel blather",
        "",
        None,
    ]
    scored_df = toxicity.score(
        spark.createDataFrame(enumerate(test_texts), corpora.DOCUMENT_SCHEMA), model
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [1, 0, 0, 0, 0]


def test_generalizes_across_rare_variants_of_an_insult(spark):
    variants = [
        INSULTS[1] + vowel + consonant for vowel in "aeiou" for consonant in "dlmnrs"
    ]
    toxic_phrases = [
        " ".join(variants[(i + offset) % 30] for offset in (0, 7, 19))
        for i in range(30)
    ]
    texts = [
        f"{corpora.generate_text(80, n)} {toxic_phrases[n] if n < 30 else ''}"
        for n in range(150)
    ]
    model = toxicity.fit(
        spark.createDataFrame(enumerate(texts), corpora.DOCUMENT_SCHEMA),
        spark.createDataFrame(
            [(n, int(n < 30)) for n in range(150)], "doc_id long, toxic int"
        ),
    )
    test_texts = [
        " ".join([corpora.generate_text(80, 999), *variants[:3]]),
        corpora.generate_text(80, 999),
    ]
    scored_df = toxicity.score(
        spark.createDataFrame(enumerate(test_texts), corpora.DOCUMENT_SCHEMA), model
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [1, 0]


def test_held_out_language_accuracy_and_calibration(spark, market_dir):
    docs = queries.read_table(spark, market_dir, "documents")
    predictions_df = (
        queries.language_id(spark, market_dir).filter("held_out").join(docs, "doc_id")
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, market_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, market_dir, name) for name in ("documents", "labels")
    )
    altered_lang = F.when(documents.assign_fold(3) == 1, "xx").otherwise(F.col("lang"))
    altered_label = F.when(documents.assign_fold(5) == 0, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    docs.withColumn("lang", altered_lang).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", altered_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for query in (queries.toxicity_scores, queries.language_id):
        baseline, altered = (
            sorted(query(spark, str(path)).collect()) for path in (market_dir, tmp_path)
        )
        assert [row.score for row in baseline] == pytest.approx(
            [row.score for row in altered], abs=1e-5
        )


def test_language_is_undetermined_for_texts_without_letters(spark):
    syllables_by_lang = {"aa": ("ka", "lo", "mi"), "bb": ("да", "нет", "ры")}
    rows = [
        (n, corpora.generate_text(30, n, syllables_by_lang[lang]), lang)
        for n in range(20)
        for lang in syllables_by_lang
    ]
    rows += [(50, None, "aa"), (51, "123", "cc"), (52, "kalo", None)]
    model = language.fit(
        spark.createDataFrame(rows, f"{corpora.DOCUMENT_SCHEMA}, lang string")
    )
    test_texts = [
        "Mika LOLO",
        "1 " * 50_000 + "Нетры дада",
        None,
        "",
        "12 … \U0001f600",
    ]
    predictions_df = language.predict(
        spark.createDataFrame(enumerate(test_texts), corpora.DOCUMENT_SCHEMA), model
    )
    assert model.languages == ["aa", "bb"]
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]


def test_l1_regularization_produces_sparse_weights():
    texts = [
        corpora.generate_text(50, n, ("ka", "lo", "mi" if n % 2 else "tu"))
        for n in range(60)
    ]
    features = count_ngrams(pa.array(texts)).tf_idf(np.ones(FEATURES, np.float32))
    labels, nonzero_counts = np.arange(60) % 2, []
    for learner in (Ftrl(l1=0), Ftrl(l1=0.2)):
        learner.learn(state := np.zeros((2, FEATURES, 2), np.float32), features, labels)
        assert (features.times(learner.weights(state).T).argmax(axis=1) == labels).all()
        nonzero_counts.append(np.count_nonzero(learner.weights(state)))
    assert nonzero_counts[1] < 0.7 * nonzero_counts[0]
