"""Tests for all document operators on edge cases, column conflicts, empty texts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from ticklake.llm import language, pieces, toxicity
from ticklake.llm.decontamination import find_leaks
from ticklake.llm.near_dedup import near_duplicate_groups
from ticklake.llm.quality import judge_quality
from ticklake.llm.substring_dedup import remove_repeated_words
from ticklake.llm.suffix_dedup import remove_repeated_bytes

CONFLICTING_COLUMNS = "key marks first count root kept score ids leaks n_words n_removed toxic label".split()


def toxicity_scores(docs):
    return toxicity.score(
        docs, toxicity.fit(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    )


OPERATORS = {
    "substrings": (
        remove_repeated_words,
        {"n_words": 0, "n_removed": 0, "kept_text": ""},
    ),
    "suffixes": (
        remove_repeated_bytes,
        {"n_bytes": 0, "removed_spans": [], "kept_bytes": b""},
    ),
    "near duplicates": (near_duplicate_groups, {"n_shingles": 0, "kept": True}),
    "pieces": (
        lambda docs: pieces.decode(pieces.encode(docs)),
        {"ids": [], "decoded": ""},
    ),
    "toxicity": (toxicity_scores, {"predicted": 0}),
    "leaks": (
        lambda docs: find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text")),
        {"leaks": [], "contaminated": False},
    ),
    "quality": (judge_quality, {"n_words": 0, "base_failed": True, "kept": False}),
    "language": (
        lambda docs: language.predict(docs, language.fit(docs)),
        {"lang_pred": "und", "score": 0.0},
    ),
}

INPUTS = {
    "odd rows": corpora.edge_case_rows(),
    "empty texts": [(1, None), (2, "")],
    "no rows": [],
}


@pytest.mark.parametrize("rows", INPUTS.values(), ids=INPUTS)
@pytest.mark.parametrize(("operator", "for_no_text"), OPERATORS.values(), ids=OPERATORS)
def test_preserves_rows_and_returns_defaults_for_empty_text(
    spark, operator, for_no_text, rows
):
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "lang"], F.lit("x")) | {
        "source": F.lit(None).cast("string")
    }
    docs = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )
    results = operator(docs).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    empty_text_ids = {doc_id for doc_id, text in rows if not text}
    for row in results:
        assert len(set(row.__fields__)) == len(row)
        if row.doc_id in empty_text_ids:
            assert {name: row[name] for name in for_no_text} == for_no_text
