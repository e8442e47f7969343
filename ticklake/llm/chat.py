"""Convert each conversation into one training example per participant, using only Spark SQL.

In each example, the participant's own turns get the assistant role and contribute to the loss.
Other speakers become named users, and system turns keep their role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.ranking import with_row_numbers
from ticklake.sources import scratch

# Special tokens of the ChatML template.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_COLUMNS = ("turn", "speaker", "text")


def rotate_perspectives(
    turns: DataFrame, speaker_column: str = "role", max_turns: int = 1024
) -> DataFrame:
    """Render rows with ``conv_id``, ``turn``, ``text`` and a speaker as ChatML per participant.

    Returns ``conv_id``, ``part``, ``perspective`` (the speaker in the assistant role), the
    ``messages`` with ``role``, ``name`` and ``content``, their rendered ``text``, and its
    ``loss_mask``: the 0-based, end-exclusive character spans to train on. Each span covers the
    content of an assistant message and its end token.

    Conversations longer than ``max_turns`` are split into consecutive parts, each rendered for its
    own speakers. Nothing is truncated. Turns are sorted by number, nulls first, with ties broken by
    speaker and text. Identical rows are deduplicated. Null text is treated as empty, a null speaker
    becomes `UNKNOWN_SPEAKER`, and rows with a null ``conv_id`` form one conversation. System-only
    conversations have no participants and, like empty input, produce no rows. Other columns are
    ignored.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS))).alias(
        "turns"
    )
    parts = (
        _with_parts(normalized, max_turns).groupBy("conv_id", "part").agg(sorted_turns)
    )

    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM_ROLE)
    examples = parts.withColumn("perspective", F.explode(participants))
    examples = examples.withColumn("messages", F.transform("turns", _as_message)).drop(
        "turns"
    )
    text = F.array_join(F.transform("messages", _render_message), "")
    return examples.withColumns(
        {"text": text, "loss_mask": _loss_mask(F.col("messages"))}
    )


def _as_message(turn: Column) -> Column:
    role = (
        F.when(turn["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .when(turn["speaker"] == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(
        role == "user",
        F.regexp_replace(_sanitize_special_tokens(turn["speaker"]), r"\s", "_"),
    )
    return F.struct(
        role.alias("role"),
        name.alias("name"),
        _sanitize_special_tokens(turn["text"]).alias("content"),
    )


def _sanitize_special_tokens(text: Column) -> Column:
    """Strip the pipes from ChatML tokens in input text so that they cannot inject a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(START), F.concat_ws(" name=", message.role, message["name"]), F.lit("\n")
    )


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message["content"], F.lit(f"{END}\n"))


def _loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        with_span = F.array_append(acc["spans"], span)
        spans = F.when(message["role"] == "assistant", with_span).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans)["spans"]


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_convs = scratch.materialize(
        turn_counts.filter(F.col("count") > max_turns), "long-conversations"
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    unsplit = turns.join(long_convs, join_condition, "left_anti").withColumn(
        "part", F.lit(0)
    )
    numbered = with_row_numbers(
        turns.join(long_convs, join_condition, "left_semi").distinct(),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
    )
    return unsplit.union(
        numbered.select(*turns.columns, F.floor((F.col("place") - 1) / max_turns))
    )
