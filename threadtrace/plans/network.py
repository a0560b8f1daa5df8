"""Graph analysis of participant contacts and linked conversations in a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.messages import IN_CONVERSATION, any_deleted
from threadtrace.functions.text import lower_ascii
from threadtrace.functions.times import month_start
from threadtrace.operators.communities import find_communities
from threadtrace.operators.components import connected_components
from threadtrace.operators.distances import nearest_origin
from threadtrace.operators.pagerank import pagerank
from threadtrace.operators.pairs import generate_member_pairs
from threadtrace.operators.running import with_group_totals
from threadtrace.operators.slices import slice_by_hash
from threadtrace.plans.conversations import (
    group_by_conversation,
    conversation_memberships,
)
from threadtrace.plans.participants import replies
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.sources.workspace import materialize

# Node IDs are strings with a one-letter type prefix; conversations use "v".
_CONVERSATION_NODE = "concat('v', export_id, ':', conversation_uid)"


def _conversation_pairs(messages: DataFrame, member_col: str) -> DataFrame:
    """Return each conversation's member pairs, with its ``has_deletion`` and ``started_at``."""
    members = group_by_conversation(messages, member_col).agg(
        any_deleted().alias("deleted"),
        F.min("conversation_datetime").alias("first_time"),
    )
    enriched_members = with_group_totals(
        members,
        CONVERSATION_KEY,
        slice_by_hash(messages.filter(IN_CONVERSATION), CONVERSATION_KEY, member_col),
        has_deletion=(F.max, "deleted"),
        started_at=(F.min, "first_time"),
        member_count=(F.sum, f"int({member_col} IS NOT NULL)"),
    )
    eligible_members = enriched_members.filter(
        f"{member_col} IS NOT NULL AND member_count >= 2"
    )
    return generate_member_pairs(
        eligible_members, CONVERSATION_KEY, member_col, "member_count"
    )


def participant_pairs(messages: DataFrame) -> DataFrame:
    """Count the conversations each pair of participants shares, and how many have deletions."""
    return (
        _conversation_pairs(
            messages.withColumnRenamed("sender_email", "sender"), "sender"
        )
        .groupBy("sender_a", "sender_b")
        .agg(
            F.count("*").alias("shared_conversations"),
            F.count_if("has_deletion").alias("shared_with_deletion"),
            F.count_distinct("export_id").alias("export_count"),
        )
    )


def domain_contacts(messages: DataFrame) -> DataFrame:
    """Count shared conversations per pair of email domains and conversation start month."""
    sender = F.col("sender_email")
    domain = F.when(
        sender.contains("@"), lower_ascii(F.substring_index(sender, "@", -1))
    )
    return (
        _conversation_pairs(messages.withColumn("domain", domain), "domain")
        .filter("started_at IS NOT NULL")
        .groupBy(
            month_start(F.col("started_at")).alias("month"), "domain_a", "domain_b"
        )
        .agg(
            F.count("*").alias("conversation_count"),
            F.count_if("has_deletion").alias("with_deletion_count"),
        )
    )


def _with_min_member_and_size(
    df: DataFrame, label_col: str, member_col: str
) -> DataFrame:
    """Add each label's ``smallest`` member and group ``size``. Handles skewed labels."""
    df = materialize(df)
    slices = slice_by_hash(df, [label_col], member_col)
    return with_group_totals(
        df, [label_col], slices, smallest=(F.min, member_col), size=(F.sum, "1")
    )


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Group conversations transitively linked by conversation or call IDs, for joint review."""
    identifiers = (
        messages.filter(IN_CONVERSATION)
        .select(*CONVERSATION_KEY, "conversation_id", "platform_call_id")
        .distinct()
    )
    id_nodes = (
        "array('c' || nullif(conversation_id, ''), 'p' || nullif(platform_call_id, ''))"
    )
    edges = identifiers.selectExpr(
        f"{_CONVERSATION_NODE} AS a",
        f"explode_outer(array_compact({id_nodes})) AS link",
    ).selectExpr("a", "coalesce(link, a) AS b")
    components = (
        connected_components(edges)
        .filter("startswith(node, 'v')")
        .selectExpr(
            "component",
            """struct(bigint(substr(substring_index(node, ':', 1), 2)) AS export_id,
                      substr(node, instr(node, ':') + 1) AS conversation_uid) AS conversation""",
        )
    )
    return _with_min_member_and_size(
        components, "component", "conversation"
    ).selectExpr(
        "conversation.*",
        "smallest.export_id AS root_export_id",
        "smallest.conversation_uid AS root_conversation_uid",
        "size AS family_size",
    )


def contact_groups(messages: DataFrame) -> DataFrame:
    """Group participants into connected components based on shared conversations."""
    edges = conversation_memberships(messages).selectExpr(
        f"{_CONVERSATION_NODE} AS a", "'s' || sender_email AS b"
    )
    components = (
        connected_components(edges)
        .filter("startswith(node, 's')")
        .selectExpr("component", "substr(node, 2) AS sender_email")
    )
    return _with_min_member_and_size(
        components, "component", "sender_email"
    ).selectExpr("sender_email", "smallest AS group_id", "size AS group_size")


def custodian_distance(messages: DataFrame, holds: DataFrame) -> DataFrame:
    """Compute the hop count from each participant to the nearest custodian under a legal hold."""
    members = materialize(
        conversation_memberships(messages).withColumnRenamed("sender_email", "member")
    )
    participants = members.select("member").distinct()
    custodians = participants.join(
        holds, F.expr("member = custodian_email"), "left_semi"
    )
    distances = nearest_origin(members, CONVERSATION_KEY, custodians)
    return participants.join(distances, "member", "left").selectExpr(
        "member AS sender_email", "hops", "origin AS nearest_custodian"
    )


def participant_influence(messages: DataFrame) -> DataFrame:
    """Compute each participant's PageRank in the reply graph; receiving replies raises the rank."""
    nodes = (
        conversation_memberships(messages).selectExpr("sender_email AS node").distinct()
    )
    edges = replies(messages).groupBy("responder", "addressee").count()
    ranks = pagerank(nodes, edges.toDF("source", "target", "weight"))
    return ranks.selectExpr("node AS sender_email", "rank AS influence")


def participant_communities(messages: DataFrame) -> DataFrame:
    """Detect communities of participants who mostly communicate with each other."""
    members = materialize(
        conversation_memberships(messages).withColumnRenamed("sender_email", "member")
    )
    communities = (
        members.select("member")
        .distinct()
        .join(find_communities(members, CONVERSATION_KEY), "member", "left")
        .selectExpr("member", "coalesce(community, member) AS community")
    )
    return _with_min_member_and_size(communities, "community", "member").selectExpr(
        "member AS sender_email", "smallest AS community_id", "size AS community_size"
    )
