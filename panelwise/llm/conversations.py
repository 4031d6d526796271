"""Convert chat turns into training examples for ``packing``, with loss computed only on the replies."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from panelwise.llm.packing import part
from panelwise.llm.tables import sanitize_text
from panelwise.runtime.joins import Lookup
from panelwise.runtime.ranking import with_running_total

_TURN_COLUMNS = ["turn", "role", "text"]


def build_conversation_examples(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    example_turns: int = 256,
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The output has ``doc_id`` (the conv_id), ``section`` and ``parts``. Each turn is formatted as ``role: text``
    plus a newline. Everything after the colon contributes to the loss if the role is in ``loss_roles``.
    Conversations are split every ``example_turns`` turns into sections numbered from 0, so no task collects an
    unbounded conversation. Row order is deterministic across task retries.

    Duplicate rows are dropped. Null turn numbers sort first, and ties are broken by role, then text. A null role
    becomes ``unknown``, null text becomes empty, and text is never truncated. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if example_turns < 1:
        raise ValueError(f"example_turns must be at least 1, got {example_turns}")

    def turn_to_parts(turn: Column) -> Column:
        prefix = concat(turn["role"], lit(":"))
        content = concat(lit(" "), turn["text"], lit("\n"))
        return array(
            part(prefix, False), part(content, turn["role"].isin(list(loss_roles)))
        )

    role = coalesce("role", lit("unknown"))
    normalized = turns.select(
        col("conv_id").cast("long"), "turn", role, sanitize_text("text")
    ).toDF("doc_id", *_TURN_COLUMNS)
    parts = flatten(
        transform(sort_array(collect_set(struct(*_TURN_COLUMNS))), turn_to_parts)
    )
    examples = (
        _with_sections(normalized, example_turns)
        .groupBy("doc_id", "section")
        .agg(parts.alias("parts"))
    )
    return examples.sortWithinPartitions("doc_id", "section")


def _with_sections(turns: DataFrame, example_turns: int) -> DataFrame:
    """Add the ``section`` column. Turns are numbered, in slices, only for conversations that may need splitting."""
    long_conversations = Lookup(
        turns.groupBy("doc_id").count().filter(col("count") > example_turns), ["doc_id"]
    )
    if long_conversations.is_empty:
        return turns.withColumn("section", lit(0).cast("long"))
    numbered = with_running_total(
        long_conversations.join(turns, "semi").distinct(),
        "number",
        lit(1),
        _TURN_COLUMNS,
        ["doc_id"],
    )
    sectioned = numbered.withColumn(
        "section", expr(f"(number - 1) div {example_turns:d}")
    ).drop("number")
    return sectioned.unionByName(
        long_conversations.join(turns, "anti").withColumn("section", lit(0))
    )
