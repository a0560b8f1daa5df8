"""Data quality checks for missing, duplicate or altered data in a stored message table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions import records as rules
from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TIME,
    IN_CONVERSATION,
    IS_DELETED,
    count_conversations,
)
from threadtrace.functions.text import lower_ascii
from threadtrace.functions.times import seconds_between
from threadtrace.operators.quantiles import rank_values, value_at_rank
from threadtrace.operators.running import before, with_group_totals, with_running
from threadtrace.operators.slices import slice_by_hash, slice_by_quantiles
from threadtrace.plans.conversations import (
    group_by_conversation,
    with_source_order_totals,
)
from threadtrace.schemas import CONVERSATION_KEY, MESSAGE_KEY
from threadtrace.settings import DELETED_MARKER
from threadtrace.sources.workspace import materialize


def message_table_audit(
    messages: DataFrame, deleted_marker: str = DELETED_MARKER
) -> DataFrame:
    """Return one row per message and ``problem``: a duplicate or an incorrect derived column."""
    text = F.col("message_text")
    uid = rules.conversation_uid(F.col("extraction_group_id"), F.col("conv_seq"))
    column_checks = {
        "length": ("message_len", rules.message_length(text)),
        "status": ("message_status", rules.message_status(text, deleted_marker)),
        "uuid_flag": (
            "conversation_id_is_uuid",
            rules.is_uuid(F.col("conversation_id")),
        ),
        "uid": ("conversation_uid", uid),
        "block_id": ("conversation_block_id", F.col("conv_seq")),
    }
    check_results = messages.groupBy(
        *MESSAGE_KEY,
        "conv_seq",
        "has_deleted_in_conversation",
        F.expr(f"{IS_DELETED} AS deleted"),
        *(
            (~expected.eqNullSafe(F.col(stored_col))).alias(problem)
            for problem, (stored_col, expected) in column_checks.items()
        ),
    ).agg(F.expr("count(*) > 1 AS repeated"))

    block_key = ["export_id", "conv_seq"]
    slices = slice_by_quantiles(messages, block_key, "row_num")
    return (
        with_group_totals(
            check_results, block_key, slices, any_deleted=(F.max, "deleted")
        )
        .withColumn(
            "deleted_flag", F.expr("has_deleted_in_conversation != any_deleted")
        )
        .unpivot(
            MESSAGE_KEY,
            ["repeated", "deleted_flag", *column_checks],
            "problem",
            "found",
        )
        .filter("found")
        .drop("found")
    )


def missing_sequence_ranges(messages: DataFrame) -> DataFrame:
    """Find sequence gaps in each conversation, where rows were lost and not marked as deleted."""
    sequenced = messages.filter(f"{IN_CONVERSATION} AND message_sequence >= 1")
    ordered = with_running(
        sequenced.select(*CONVERSATION_KEY, "message_sequence").distinct(),
        CONVERSATION_KEY,
        ["message_sequence"],
        slice_by_quantiles(sequenced, CONVERSATION_KEY, "message_sequence"),
        previous=before(F.max, "message_sequence"),
    )
    return ordered.selectExpr(
        *CONVERSATION_KEY,
        "nvl(previous, 0) + 1 AS first_missing",
        "message_sequence - 1 AS last_missing",
        "message_sequence - 1 - nvl(previous, 0) AS missing_count",
    ).filter("missing_count > 0")


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Find messages dated before a preceding one in source order (a clock error or tampering)."""
    timestamp = F.col("conversation_datetime")
    prior_max = F.col("latest_earlier_time")
    ordered = with_source_order_totals(
        messages.filter(HAS_TIME),
        ["sender_email", "conversation_datetime"],
        latest_earlier_time=before(F.max, "conversation_datetime"),
    )
    seconds_behind = seconds_between(timestamp, prior_max).alias("seconds_behind")
    return ordered.filter(timestamp < prior_max).select(
        *MESSAGE_KEY,
        "conversation_uid",
        "sender_email",
        timestamp,
        prior_max,
        seconds_behind,
    )


def reused_conversation_ids(messages: DataFrame) -> DataFrame:
    """Find platform IDs used by more than one conversation. The conversations are not merged."""
    messages_with_id = messages.filter("conversation_id IS NOT NULL")
    return (
        # Pre-aggregate so the three distinct counts do not triple the message rows.
        group_by_conversation(messages_with_id, "conversation_id", "platform_call_id")
        .agg(
            F.min("conversation_datetime").alias("first_time"),
            F.max("conversation_datetime").alias("last_time"),
        )
        .groupBy("conversation_id")
        .agg(
            count_conversations().alias("conversation_count"),
            F.count_distinct("export_id").alias("export_count"),
            F.count_distinct("platform_call_id").alias("call_id_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .filter("conversation_count >= 2")
    )


def sender_spelling_variants(messages: DataFrame) -> DataFrame:
    """Find addresses that differ only in case. All reports count them as different senders."""
    by_sender = messages.filter(HAS_SENDER).groupBy("sender_email")
    variants = materialize(
        by_sender.agg(
            lower_ascii(F.col("sender_email")).alias("folded_email"),
            F.count("*").alias("row_count"),
        )
    )
    variant_stats = with_group_totals(
        variants,
        ["folded_email"],
        slice_by_hash(variants, ["folded_email"], "sender_email"),
        spelling_count=(F.sum, "1"),
        most_used=(F.min, "struct(-row_count AS rank, sender_email)"),
    )
    return variant_stats.filter("spelling_count >= 2").selectExpr(
        *variants.columns,
        "spelling_count",
        "sender_email = most_used.sender_email AS is_most_used",
    )


def message_length_outliers(messages: DataFrame) -> DataFrame:
    """Find non-deleted messages that are empty or longer than their export's ``Q3 + 3 * IQR``."""
    non_deleted = messages.filter(f"NOT {IS_DELETED}")
    lengths = (
        non_deleted.filter("message_len > 0")
        .select(*MESSAGE_KEY, "message_len")
        .distinct()
    )
    q1 = value_at_rank("message_len", "(value_count + 3) div 4")
    q3 = value_at_rank("message_len", "(3 * value_count + 3) div 4")
    # Materialize the limits so the join broadcasts them if small, or else splits skewed exports.
    upper_limits = materialize(
        rank_values(lengths, ["export_id"], "message_len")
        .groupBy("export_id")
        .agg((q3 + 3 * (q3 - q1)).alias("upper_limit"))
    )
    return (
        non_deleted.join(upper_limits, "export_id", "left")
        .filter("message_len <= 0 OR message_len > upper_limit")
        .selectExpr(
            *MESSAGE_KEY,
            "conversation_uid",
            "message_len",
            "upper_limit",
            "if(message_len <= 0, 'empty', 'long') AS finding",
        )
        .distinct()
    )


def export_coverage(
    register: DataFrame, files: DataFrame, records: DataFrame, messages: DataFrame
) -> DataFrame:
    """Reconcile the register with stored data, flagging exports with no data or no register row."""
    tables = {"file_count": files, "record_count": records, "stored_count": messages}
    tagged = (
        df.selectExpr("export_id", f"'{name}' AS counter")
        for name, df in tables.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("export_id")
        .agg(*(F.expr(f"count_if(counter = '{name}') AS {name}") for name in tables))
    )
    return (
        register.withColumn("registered", F.lit(True))
        .join(counts, "export_id", "full")
        .selectExpr(
            "export_id",
            "matter_id",
            "custodian_email",
            *(f"nvl({name}, 0) AS {name}" for name in tables),
            """CASE WHEN registered IS NULL THEN 'unregistered'
                    WHEN file_count IS NULL THEN 'no_data'
                    ELSE 'present' END AS status""",
        )
    )
