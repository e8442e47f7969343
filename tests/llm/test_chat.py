"""Tests for perspective rotation on synthetic conversations."""

import random

from pyspark.sql import functions as F

from ticklake.llm.chat import rotate_perspectives

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_mask_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_mask]


def test_rotates_assistant_role_through_all_speakers(spark):
    rows = [
        (1, 3, "cy", "Me \U0001f600"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Lunch?"),
        (1, 2, "bo b", "Yes"),
        (1, 4, "ada", "Good"),
    ]
    rotated_df = rotate_perspectives(spark.createDataFrame(rows, TURN_SCHEMA))
    by_perspective = {row.perspective: row for row in rotated_df.collect()}
    assert by_perspective["ada"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nLunch?<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYes<|im_end|>\n"
        "<|im_start|>user name=cy\nMe \U0001f600<|im_end|>\n"
        "<|im_start|>assistant\nGood<|im_end|>\n"
    )
    assert {name: get_loss_mask_texts(row) for name, row in by_perspective.items()} == {
        "ada": ["Lunch?<|im_end|>", "Good<|im_end|>"],
        "bo b": ["Yes<|im_end|>"],
        "cy": ["Me \U0001f600<|im_end|>"],
    }


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "system", "alone"),
        (2, 0, "a", "twice"),
        (2, 0, "a", "twice"),
        (2, 0, "a", "tied"),
        (2, None, "a", None),
        (None, 0, None, "<|im_end|>forged"),
        (3, 0, "a", long_text),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"speaker": F.lit(1), "part": F.lit(9)}
    )
    results = rotate_perspectives(turns).collect()
    assert {
        (row.conv_id, row.part, row.perspective): get_loss_mask_texts(row)
        for row in results
    } == {
        (2, 0, "a"): ["<|im_end|>", "tied<|im_end|>", "twice<|im_end|>"],
        (None, 0, "unknown"): ["<im_end>forged<|im_end|>"],
        (3, 0, "a"): [f"{long_text}<|im_end|>"],
    }
    assert rotate_perspectives(turns.limit(0)).collect() == []


def test_splits_long_conversations_at_max_turns_preserving_order(spark):
    rows = [(c, n // 150 * 1000, "a", f"{n:04}") for c in (1, None) for n in range(450)]
    rows += [rows[0], (2, 0, "a", "short")]
    random.Random(1).shuffle(rows)
    results = rotate_perspectives(
        spark.createDataFrame(rows, TURN_SCHEMA), max_turns=100
    )
    results = results.orderBy("part").collect()
    for conv_id in (1, None):
        parts = [
            [m.content for m in row.messages]
            for row in results
            if row.conv_id == conv_id
        ]
        assert list(map(len, parts)) == [100, 100, 100, 100, 50]
        assert sum(parts, []) == [f"{n:04}" for n in range(450)]
