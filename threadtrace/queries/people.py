"""Queries on participants and their communication networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.plans import network, participants
from threadtrace.queries import inputs


def participant_timeline(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each sender's messages chronologically, with the gap since the previous one."""
    return participants.participant_timeline(inputs.messages(spark, case_dir))


def reply_latency(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute reply counts and latency for each sender and responder pair."""
    return participants.reply_latency(inputs.messages(spark, case_dir))


def activity_spikes(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find days when a sender's volume far exceeded their trailing four-week baseline."""
    return participants.activity_spikes(inputs.messages(spark, case_dir))


def off_hours_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each sender's message volume outside working hours."""
    return participants.off_hours_activity(inputs.messages(spark, case_dir))


def concurrent_conversations(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each sender's peak number of concurrent conversations."""
    return participants.concurrent_conversations(inputs.messages(spark, case_dir))


def participant_pairs(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize the conversations shared by each pair of participants."""
    return network.participant_pairs(inputs.messages(spark, case_dir))


def domain_contacts(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize monthly contact between organizations, identified by email domain."""
    return network.domain_contacts(inputs.messages(spark, case_dir))


def linked_conversations(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find connected components of conversations linked by shared IDs."""
    return network.linked_conversations(inputs.messages(spark, case_dir))


def contact_groups(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find connected components of the participant contact graph."""
    return network.contact_groups(inputs.messages(spark, case_dir))


def custodian_distance(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each participant's hop distance to the nearest custodian under a legal hold."""
    holds = inputs.holds(spark, case_dir)
    return network.custodian_distance(inputs.messages(spark, case_dir), holds)


def participant_influence(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each participant's centrality in the reply graph."""
    return network.participant_influence(inputs.messages(spark, case_dir))


def participant_communities(spark: SparkSession, case_dir: str) -> DataFrame:
    """Detect communities of participants who mostly communicate with each other."""
    return network.participant_communities(inputs.messages(spark, case_dir))
