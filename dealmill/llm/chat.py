"""Convert conversations into prefix-target examples for supervised fine-tuning.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every ``<|`` in the text is escaped
by inserting a backslash between the two characters, in addition to any already there. This prevents
special-token injection, leaves ordinary text unchanged, and is reversed by ``unescape``. Roles are
percent-encoded. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from dealmill.llm.corpus import text_or_empty
from dealmill.session import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EXAMPLES_PER_TASK_ROW = 16


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_target_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all earlier turns as context.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, the ``n_turns`` included, their formatted ``text``, and ``is_whole``, true if they
    are the entire conversation. The loss mask covers only the last reply's text: ``loss_length``
    code points from the zero-based ``loss_start``. With ``keep_unanswered``, a conversation that
    doesn't end in a reply also produces an example with all its turns and an empty mask.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, and empty input produces no examples.

    Each example contains its full context, so a conversation must fit in one row. The examples
    of a long conversation are built across multiple tasks.
    """
    included_turns = F.slice("turns", 1, col("n_turns"))
    last_turn = element_at("turns", col("n_turns"))
    reply_length = when(
        last_turn["role"] == target_role, length(last_turn["escaped"])
    ).otherwise(0)
    examples = (
        _distribute_conversations(
            _with_example_ends(
                _collect_conversations(turns), target_role, keep_unanswered
            )
        )
        .withColumn("n_turns", explode("ends"))
        .withColumns(
            {
                "text": concat_ws("", transform(included_turns, _format_turn)),
                "reply": reply_length,
            }
        )
    )
    return examples.select(
        "conv_id",
        "n_turns",
        (col("n_turns") == col("all_turns")).alias("is_whole"),
        "text",
        (length("text") - len(TURN_END) - col("reply")).alias("loss_start"),
        col("reply").alias("loss_length"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    pattern = lit(f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}")
    return zip_with(
        regexp_extract_all(formatted_text, pattern, 1),
        regexp_extract_all(formatted_text, pattern, 2),
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums to verify that no turn is lost and each reply is a target once.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` from the example containing all
    turns, ``loss_chars`` and ``loss_sha256`` of all text under the loss masks in order,
    ``formatted_chars`` and ``n_examples``.
    """
    target_text = unescape(substring("text", col("loss_start") + 1, col("loss_length")))
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
        struct("n_turns", target_text.alias("text")).alias("masked"),
        length("text").alias("chars"),
    )
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    digest = when(isnotnull("turns"), sha2(concat_ws("", lines), 256))
    totals = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(digest).alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("masked"))["text"]).alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _collect_conversations(turns: DataFrame) -> DataFrame:
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        escape(text_or_empty()).alias("escaped"),
    )
    return turns.groupBy("conv_id").agg(sort_array(collect_list(turn)).alias("turns"))


def _with_example_ends(
    conversations: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Add ``ends``, the turn count of each example, and ``all_turns``, the conversation's total."""

    def example_end(turn: Column, index: Column) -> Column:
        keep_final_turn = lit(keep_unanswered) & (index + 1 == size("turns"))
        return when((turn["role"] == target_role) | keep_final_turn, index + 1)

    ends = array_compact(transform("turns", example_end))
    return conversations.withColumns({"ends": ends, "all_turns": size("turns")})


def _distribute_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition long conversations into chunks of examples, each with only the turns it needs."""
    is_long = size("ends") > EXAMPLES_PER_TASK_ROW
    chunk_starts = sequence(lit(1), size("ends"), lit(EXAMPLES_PER_TASK_ROW))
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("ends", F.slice("ends", col("first"), EXAMPLES_PER_TASK_ROW))
        .withColumn("turns", F.slice("turns", 1, array_max("ends")))
        .repartition(shuffle_partitions(conversations.sparkSession), "conv_id", "first")
    )
    return conversations.filter(~is_long).unionByName(chunks.drop("first"))


def _format_turn(turn: Column) -> Column:
    role = url_encode(turn["role"])
    return concat(lit(TURN_START), role, lit("\n"), turn["escaped"], lit(TURN_END))
