"""Build readable transcripts and search term hit counts for document review."""

from __future__ import annotations

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.messages import IN_CONVERSATION, IS_DELETED
from threadtrace.functions.text import join_in_order, lower_ascii
from threadtrace.operators.running import cumulative
from threadtrace.operators.slices import (
    SLICE_COLUMN,
    slice_by_quantiles,
    partition_keys,
)
from threadtrace.plans.conversations import (
    group_by_conversation,
    with_source_order_totals,
)
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.settings import TERMS_PER_PASS

_ENTRY_EXPR = "concat('[', row_num, '] ', nvl(sender_email, ''), ': ', nvl(message_text, '')) AS entry"
_HIT_COUNT_COLUMNS = ["message_count", "conversation_count", "review_message_count"]


def _concat_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.count("*").alias("entry_count"),
        join_in_order("row_num", F.col("entry"), "\n").alias("transcript"),
    )


def conversation_transcripts(messages: DataFrame) -> DataFrame:
    """Render one transcript per conversation, with a ``[row] sender: text`` line per message.

    Large conversations are sorted and rendered per slice, then concatenated. A transcript is still
    a single value and so cannot exceed 2 GB; ``transcript_volumes`` avoids this limit.
    """
    conversation_messages = messages.filter(IN_CONVERSATION)
    entries = conversation_messages.selectExpr(
        *CONVERSATION_KEY, "row_num", _ENTRY_EXPR
    ).distinct()
    slices = slice_by_quantiles(conversation_messages, CONVERSATION_KEY, "row_num")
    if slices is None:
        return _concat_entries(entries, CONVERSATION_KEY)
    sliced_entries = slices.assign(entries.filter(slices.large))
    large_transcripts = (
        _concat_entries(sliced_entries, partition_keys(CONVERSATION_KEY, slices))
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.sum("entry_count"), join_in_order(SLICE_COLUMN, F.col("transcript"), "\n")
        )
    )
    return _concat_entries(entries.filter(~slices.large), CONVERSATION_KEY).union(
        large_transcripts
    )


def transcript_volumes(messages: DataFrame, entries_per_volume: int = 100) -> DataFrame:
    """Split transcripts into numbered, fixed-size volumes to support any conversation length."""
    numbered = with_source_order_totals(
        messages, [_ENTRY_EXPR], place=cumulative(F.sum, "1")
    )
    volume = F.expr(f"(place - 1) div {entries_per_volume} + 1")
    return _concat_entries(
        numbered.withColumn("volume", volume), [*CONVERSATION_KEY, "volume"]
    )


def search_term_hits(messages: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each term's matching messages, matching conversations and those conversations' size.

    Terms match literally, ignoring ASCII case only. They are inlined into the scan instead of
    being joined to every message, in batches of up to ``TERMS_PER_PASS``; each batch takes one
    pass over the messages.
    """
    terms = terms.withColumn("needle", lower_ascii(F.col("term")))
    batch_size = TERMS_PER_PASS.get(messages.sparkSession)
    term_rows = terms.filter("term != ''").select("needle").distinct().toLocalIterator()
    batch_results = [
        terms.selectExpr(
            "needle", *(f"0L AS {name}" for name in _HIT_COUNT_COLUMNS)
        ).filter("false")
    ]
    while batch := [row.needle for row in islice(term_rows, batch_size)]:
        batch_results.append(_count_hits(messages, batch))
    return (
        terms.join(reduce(DataFrame.union, batch_results), "needle", "left")
        .select("term_id", "term", *_HIT_COUNT_COLUMNS)
        .fillna(0, _HIT_COUNT_COLUMNS)
    )


def _count_hits(messages: DataFrame, terms: list[str]) -> DataFrame:
    searchable = messages.withColumns(
        {
            "needles": F.lit(terms),
            "text": lower_ascii(F.expr(f"if({IS_DELETED}, NULL, message_text)")),
        }
    )
    # Every message also matches the sentinel index -1, whose count gives the conversation size.
    match_exprs = ", ".join(
        f"if(contains(text, needles[{i}]), '{i}', NULL)" for i in range(len(terms))
    )
    conversation_size = F.max("hits").over(Window.partitionBy(*CONVERSATION_KEY))
    return (
        group_by_conversation(
            searchable, F.expr(f"concat_ws(',', '-1', {match_exprs}) AS found")
        )
        .count()
        .selectExpr(*CONVERSATION_KEY, "count", "explode(split(found, ',')) AS needle")
        .groupBy(*CONVERSATION_KEY, F.expr("int(needle) AS needle"))
        .agg(F.sum("count").alias("hits"))
        .withColumn("size", conversation_size)
        .filter("needle >= 0")
        .groupBy(F.lit(terms)[F.col("needle")].alias("needle"))
        .agg(F.sum("hits"), F.count("*"), F.sum("size"))
    )
