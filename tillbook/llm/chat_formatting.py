"""Convert multi-speaker dialogues into training samples using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.columns import broadcast_if_small, join_null_safe, let, text_or_empty
from tillbook.operators.relational import pushdown_barrier
from tillbook.operators.running import with_running_aggregates
from tillbook.sources.folders import materialize, materialize_result


@dataclass(frozen=True)
class ChatFormat:
    """Special tokens and role names for a chat template. Defaults to ChatML.

    Each turn is rendered as ``open``, the role, a newline, the text, ``close`` and a newline.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="
    system: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    turns_df: DataFrame,
    *,
    speaker: str = "role",
    chat: ChatFormat = ChatFormat(),
    part_chars: int = 32_768,
) -> DataFrame:
    """Render each dialogue in (``conv_id``, ``turn``, ``speaker``, ``text``) once per participant.

    The participant named in ``perspective`` takes the assistant role, and the others become named users. Turns whose
    speaker is ``chat.system`` keep the system role. Each output row has the rendered ``text``, ``n_turns`` and a loss
    ``mask`` of (``start``, ``end``) code point offsets, covering each assistant turn's text and closing token.

    Dialogues are split at turn boundaries into parts of about ``part_chars`` characters, so a dialogue does not need
    to fit in one row or task. All perspectives use the same split points. Concatenating a perspective's texts in
    ``part`` order gives the full dialogue.

    Turns are ordered by ``turn`` (nulls first), with ties broken by speaker and text hash. Identical rows are
    deduplicated, and null text is treated as empty. Turns with a null speaker are assigned to the user
    ``chat.unknown_speaker``, who gets no perspective, so a dialogue with only those and system turns produces no rows.
    Rows with a null ``conv_id`` form one dialogue. A space is inserted into special tokens found in texts or names to
    prevent turn injection. Other columns are ignored.
    """
    normalised_df = turns_df.select(
        "conv_id", "turn", col(speaker).cast("string"), text_or_empty()
    )
    normalised_df = normalised_df.toDF("conv_id", "turn", "speaker", "text").withColumn(
        "text_hash", xxhash64("text")
    )
    turn_keys = ["conv_id", "turn", "speaker", "text_hash"]
    overflow_df = materialize_result(
        turns_df.sparkSession,
        lambda: _assign_overflow_parts(normalised_df, turn_keys, chat, part_chars),
    )

    sorted_turns = sort_array(
        collect_set(struct("turn", "speaker", "text_hash", "text"))
    )
    assigned_df = join_null_safe(normalised_df, overflow_df, turn_keys, "left")
    parts_df = assigned_df.groupBy("conv_id", zeroifnull("part").alias("part")).agg(
        sorted_turns.alias("turns")
    )
    # Join participants only for split dialogues to avoid shuffling the text. The rest derive them from their turns.
    with_participants_df = join_null_safe(
        parts_df,
        _get_split_dialogue_participants(normalised_df, overflow_df, chat),
        ["conv_id"],
        "left",
    )
    speakers = F.filter(
        array_distinct("turns.speaker"), lambda name: name != chat.system
    )
    perspectives = when(isnull("participant"), speakers).otherwise(array("participant"))
    perspectives_df = with_participants_df.withColumn(
        "perspective", explode(perspectives)
    )

    rendered_turns = transform(
        "turns", lambda turn: _render_turn(turn, col("perspective"), chat)
    )
    return perspectives_df.withColumn(
        "pieces", pushdown_barrier(rendered_turns)
    ).select(
        "conv_id",
        "perspective",
        "part",
        size("pieces").cast("bigint").alias("n_turns"),
        array_join(
            transform("pieces", lambda x: concat(x["head"], x["body"], lit("\n"))), ""
        ).alias("text"),
        _loss_mask_spans(col("pieces")).alias("mask"),
    )


def _assign_overflow_parts(
    turns_df: DataFrame, turn_keys: list[str], chat: ChatFormat, part_chars: int
) -> DataFrame:
    """Return the ``part`` number of each turn that falls after its dialogue's first part.

    Only long dialogues are sorted, and the text is dropped before the sort.
    """
    template_chars = len(chat.open) + len(chat.named_user) + len(chat.close) + 2
    turn_chars = (
        length("text").cast("bigint") + zeroifnull(length("speaker")) + template_chars
    )
    turn_sizes_df = turns_df.select(*turn_keys, turn_chars.alias("chars"))
    long_dialogues_df = (
        turn_sizes_df.groupBy("conv_id")
        .agg(F.sum("chars").alias("total"))
        .where(col("total") > part_chars)
    )
    long_dialogue_turns_df = join_null_safe(
        turn_sizes_df,
        long_dialogues_df.select("conv_id").hint("rebalance"),
        ["conv_id"],
        "left_semi",
    ).distinct()
    running_totals_df = with_running_aggregates(
        long_dialogue_turns_df,
        group_by=turn_keys[:1],
        order_by=turn_keys[1:],
        sum_before={"before": "chars"},
    )
    return running_totals_df.selectExpr(
        *turn_keys, f"before div {part_chars} AS part"
    ).where("part > 0")


def _get_split_dialogue_participants(
    turns_df: DataFrame, overflow_df: DataFrame, chat: ChatFormat
) -> DataFrame:
    """Return the distinct (``conv_id``, ``participant``) pairs of multi-part dialogues."""
    speakers_df = (
        turns_df.where(col("speaker") != chat.system)
        .selectExpr("conv_id", "speaker AS participant")
        .distinct()
    )
    split_ids_df = overflow_df.select("conv_id").distinct().hint("rebalance")
    participants_df = materialize(
        join_null_safe(speakers_df, split_ids_df, ["conv_id"], "left_semi")
    )
    return broadcast_if_small(participants_df, "octet_length(participant)")


def _sanitise_special_tokens(text: Column, chat: ChatFormat) -> Column:
    for token in (chat.open, chat.close):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text


def _render_turn(turn: Column, perspective: Column, chat: ChatFormat) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(perspective)
    name = _sanitise_special_tokens(
        regexp_replace(
            coalesce(turn["speaker"], lit(chat.unknown_speaker)), r"\R", " "
        ),
        chat,
    )
    role = when(is_assistant, chat.assistant).when(
        turn["speaker"] == chat.system, chat.system
    )
    header = concat(
        lit(chat.open), role.otherwise(concat(lit(chat.named_user), name)), lit("\n")
    )
    body = concat(_sanitise_special_tokens(turn["text"], chat), lit(chat.close))
    return struct(header.alias("head"), body.alias("body"), is_assistant.alias("own"))


def _loss_mask_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        def build_next_state(span: Column) -> Column:
            spans = when(turn["own"], array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct((span["end"] + 1).alias("offset"), spans.alias("spans"))

        start = acc["offset"] + length(turn["head"])
        return let(
            struct(start.alias("start"), (start + length(turn["body"])).alias("end")),
            build_next_state,
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<offset: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(rendered_turns, initial_state, accumulate_spans)["spans"]
