"""Per-matter reports. Messages are pre-aggregated per export before joining the export register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_TIME,
    count_conversations,
    count_deleted,
    count_participants,
    count_with_text,
)
from threadtrace.functions.times import at_hour, month_start
from threadtrace.plans.conversations import group_by_conversation
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.sources.tables import single_row_df


def join_matters(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``matter_id``, dropping rows whose export has no matter."""
    matters = register.filter("matter_id IS NOT NULL").select("export_id", "matter_id")
    return df.join(matters, "export_id")


def triage_queue(
    messages: DataFrame, register: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each matter's top conversations to review, ranked by deletions, then message count."""
    metrics = {
        "deleted_count": count_deleted(),
        "message_count": count_with_text(),
        "participant_count": count_participants(),
    }
    conversations = group_by_conversation(messages).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    priority_window = Window.partitionBy("matter_id").orderBy(
        F.desc("deleted_count"), F.desc("message_count"), *CONVERSATION_KEY
    )
    # Spark applies this limit per task before the shuffle, so a large matter is not fully shuffled.
    return (
        join_matters(conversations, register)
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= top_n)
        .selectExpr(
            "matter_id", "bigint(priority) AS priority", *CONVERSATION_KEY, *metrics
        )
    )


def matter_rollup(messages: DataFrame, register: DataFrame) -> DataFrame:
    """Roll up volumes and deletions by matter, custodian and month, with exact distinct counts."""
    dimensions = ["matter_id", "custodian_email", "month"]
    metrics = ["total_messages", "deleted_count", "conversation_count", "sender_count"]
    monthly_counts = messages.groupBy(
        *CONVERSATION_KEY,
        "sender_email",
        month_start(F.col("conversation_datetime")).alias("month"),
    ).agg(F.count("*").alias("sent"), count_deleted().alias("deleted"))
    rolled_up = (
        monthly_counts.join(register, "export_id", "left")
        .rollup(*dimensions)
        .agg(
            F.expr(
                "array('month', 'custodian', 'matter', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.sum("sent").alias("total_messages"),
            F.sum("deleted").alias("deleted_count"),
            count_conversations().alias("conversation_count"),
            count_participants().alias("sender_count"),
        )
    )
    # A rollup over empty input has no grand total row, so union in a row of zeros.
    zero_total = single_row_df(messages.sparkSession).selectExpr(
        "'total' AS level", *(f"0L AS {name}" for name in metrics)
    )
    return (
        rolled_up.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in metrics))
    )


def matter_timeline(messages: DataFrame, register: DataFrame) -> DataFrame:
    """Return counts for all 24 hours of each matter's active days, with a rolling 24-hour total.

    The window has one row per hour, so its size is bounded by the date range, not message volume.
    """
    timestamp = F.col("conversation_datetime")
    per_export = (
        messages.filter(HAS_TIME)
        .groupBy(
            "export_id",
            timestamp.cast("date").alias("day"),
            F.hour(timestamp).alias("clock"),
        )
        .agg(F.count("*").alias("sent"), count_deleted().alias("deleted"))
    )
    hourly_counts = (
        join_matters(per_export, register)
        .groupBy("matter_id", "day", "clock")
        .agg(F.expr("struct(sum(sent) AS sent, sum(deleted) AS deleted) AS counts"))
        .groupBy("matter_id", "day")
        .agg(F.expr("map_from_entries(collect_list(struct(clock, counts))) AS active"))
        .selectExpr("*", "explode(sequence(0, 23)) AS clock")
        .withColumn("counts", F.try_element_at("active", "clock"))
    )
    trailing_window = (
        Window.partitionBy("matter_id")
        .orderBy(F.expr("24 * unix_date(day) + clock"))
        .rangeBetween(-23, 0)
    )
    return hourly_counts.select(
        "matter_id",
        at_hour(F.col("day"), F.col("clock")).alias("hour"),
        F.expr("nvl(counts.sent, 0) AS message_count"),
        F.expr("nvl(counts.deleted, 0) AS deleted_count"),
        F.expr("sum(nvl(counts.sent, 0))")
        .over(trailing_window)
        .alias("trailing_count"),
    )
