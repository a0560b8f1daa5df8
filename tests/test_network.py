"""Tests comparing the graph queries with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest

from tests.helpers import (
    to_multiset,
    make_df,
    track_materializations,
    make_message,
    collect_rows,
    select,
)
from threadtrace.operators import communities, components
from threadtrace.plans import network
from threadtrace.queries import people

CONVERSATION_MESSAGES_SQL = "FROM stored_messages WHERE conversation_uid IS NOT NULL"


def shortest_path_lengths(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def get_ordered_senders(case_dir: str) -> list[list]:
    sql = f"""SELECT list(sender_email ORDER BY row_num) FROM (SELECT DISTINCT * {CONVERSATION_MESSAGES_SQL})
              GROUP BY export_id, conversation_uid"""
    return [senders for (senders,) in select(case_dir, sql)]


def count_contacts(conversations: list[list]) -> dict[str, Counter]:
    adjacency = {
        sender: Counter()
        for senders in conversations
        for sender in set(senders) - {None}
    }
    for senders in conversations:
        for src, dst in permutations(set(senders) - {None}, 2):
            adjacency[src][dst] += 1
    return adjacency


def modularity(adjacency: dict[str, Counter], membership: dict) -> float:
    volume = Counter()
    for sender, edge_weights in adjacency.items():
        volume[membership[sender]] += edge_weights.total()
    internal_weight = sum(
        w
        for a in adjacency
        for b, w in adjacency[a].items()
        if membership[a] == membership[b]
    )
    return internal_weight / volume.total() - sum(
        (v / volume.total()) ** 2 for v in volume.values()
    )


def make_messages_df(spark, conversations: list):
    senders = [
        (conv_seq, sender)
        for conv_seq, group in enumerate(conversations, 1)
        for sender in group
    ]
    rows = [
        make_message(n, sender, block=conv_seq)
        for n, (conv_seq, sender) in enumerate(senders)
    ]
    return make_df(spark, "stored_messages", rows)


def test_linked_conversations(spark, any_case):
    adjacency = defaultdict(set)
    columns = "export_id, conversation_uid, conversation_id, platform_call_id"
    for export_id, uid, *identifiers in select(
        any_case, f"SELECT {columns} {CONVERSATION_MESSAGES_SQL}"
    ):
        keys = {
            f"{column}:{value}" for column, value in enumerate(identifiers) if value
        }
        adjacency[export_id, uid] |= keys
        for key in keys:
            adjacency[key].add((export_id, uid))
    expected = []
    for conversation in (node for node in adjacency if isinstance(node, tuple)):
        component = [
            node
            for node in shortest_path_lengths(adjacency, conversation)
            if isinstance(node, tuple)
        ]
        expected.append((*conversation, *min(component), len(component)))
    assert to_multiset(people.linked_conversations(spark, any_case)) == to_multiset(
        expected
    )


def test_contact_groups(spark, any_case):
    adjacency = count_contacts(get_ordered_senders(any_case))
    groups = {sender: shortest_path_lengths(adjacency, sender) for sender in adjacency}
    expected = [(sender, min(group), len(group)) for sender, group in groups.items()]
    assert to_multiset(people.contact_groups(spark, any_case)) == to_multiset(expected)


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, finely_sliced, monkeypatch
):
    shrink_calls = []
    original_shrink = components._shrink

    def shrink_spy(edges, edge_count, seed):
        shrink_calls.append(seed)
        return original_shrink(edges, edge_count, seed)

    monkeypatch.setattr(components, "_shrink", shrink_spy)
    chain_df = spark.range(500).selectExpr(
        "'chain' || id AS a", "'chain' || (id + 1) AS b"
    )
    star_df = spark.range(500).selectExpr("'star' AS a", "'star' || id AS b")
    labels = collect_rows(components.connected_components(chain_df.union(star_df)))
    sizes = Counter((node[:4], component) for node, component in labels)
    assert list(sizes.values()) == [501, 501]
    assert all(component.startswith(prefix) for prefix, component in sizes)
    assert 1 < len(shrink_calls) <= 16


def test_custodian_distance(spark, any_case):
    adjacency = count_contacts(get_ordered_senders(any_case))
    custodians = {
        email
        for (email,) in select(any_case, "SELECT custodian_email FROM legal_holds")
    }
    distances = {
        custodian: shortest_path_lengths(adjacency, custodian)
        for custodian in custodians & adjacency.keys()
    }
    expected = []
    for sender in adjacency:
        candidates = [
            (hops[sender], custodian)
            for custodian, hops in distances.items()
            if sender in hops
        ]
        expected.append((sender, *min(candidates, default=(None, None))))
    assert to_multiset(people.custodian_distance(spark, any_case)) == to_multiset(
        expected
    )


def reference_influence(conversations: list[list]) -> dict:
    index = {sender: n for n, sender in enumerate(count_contacts(conversations))}
    reply_counts = np.zeros((len(index), len(index)))
    for senders in conversations:
        for prev_sender, next_sender in pairwise(senders):
            if prev_sender != next_sender and None not in (prev_sender, next_sender):
                reply_counts[index[next_sender], index[prev_sender]] += 1
    reply_counts[reply_counts.sum(axis=1) == 0] = 1
    transition_matrix = (reply_counts / reply_counts.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix, np.ones(len(index))
    )
    return dict(zip(index, scores / scores.sum()))


def test_participant_influence(spark, any_case):
    expected = reference_influence(get_ordered_senders(any_case))
    actual = dict(collect_rows(people.participant_influence(spark, any_case)))
    assert actual == pytest.approx(expected, rel=0.01)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()))


def test_influence_matches_pagerank_on_slowly_converging_graphs(spark):
    star = [["hub", f"leaf{n}", "hub"] for n in range(60)]
    fan_in_chain = [["link0", f"fan{n}"] for n in range(200)] + [
        [f"link{n}" for n in range(40, -1, -1)]
    ]
    conversations = [
        *star,
        *fan_in_chain,
        ["a", "b", "c", "d", "a"],
        ["a", "outsider"],
        ["alone"],
    ]
    actual = dict(
        collect_rows(
            network.participant_influence(make_messages_df(spark, conversations))
        )
    )
    assert actual == pytest.approx(reference_influence(conversations), rel=0.01)


def test_communities(spark, any_case, sample_case):
    adjacency = count_contacts(get_ordered_senders(any_case))
    actual = collect_rows(people.participant_communities(spark, any_case))
    assert sorted(sender for sender, *_ in actual) == sorted(adjacency)
    members = defaultdict(set)
    for sender, *community in actual:
        members[tuple(community)].add(sender)
    for (label, size), group in members.items():
        assert (label, size) == (min(group), len(group))
        assert group <= shortest_path_lengths(adjacency, label).keys()
    if any_case == sample_case:
        assert (
            modularity(adjacency, {sender: label for sender, label, _ in actual}) > 0.45
        )


def test_recovers_planted_communities_regardless_of_order_and_partitioning(spark):
    teams = [[f"team{team}-{n}" for n in range(6)] for team in range(4)]
    conversations = [triple for team in teams for triple in combinations(team, 3)]
    conversations += [
        [left_team[0], right_team[1]] for left_team, right_team in pairwise(teams)
    ]
    conversations.append([member for team in teams for member in team])
    expected = to_multiset((member, team[0], 6) for team in teams for member in team)
    assert (
        to_multiset(
            network.participant_communities(make_messages_df(spark, conversations))
        )
        == expected
    )
    Random(0).shuffle(conversations)
    shuffled_df = make_messages_df(spark, conversations).repartition(5)
    assert to_multiset(network.participant_communities(shuffled_df)) == expected


def test_intermediate_membership_tables_have_no_string_columns(spark, monkeypatch):
    materializations = track_materializations(communities, monkeypatch)
    conversations = list(combinations([f"member{n}@a.test" for n in range(5)], 3))
    assert (
        len(
            collect_rows(
                network.participant_communities(make_messages_df(spark, conversations))
            )
        )
        == 5
    )
    membership_dtypes = [
        dtypes
        for dtypes, row_count, _ in materializations
        if row_count > len(conversations)
    ]
    assert membership_dtypes and not any(
        "string" in dtypes for dtypes in membership_dtypes
    )


def dense_halves() -> list:
    rng = Random(0)
    return [
        [f"{community ^ (rng.random() < 0.02)}-{rng.randrange(150)}" for _ in range(2)]
        for community in (0, 1) * 6000
    ]


def large_rooms() -> list:
    return [
        ["bot", *map(str, range(200 * room, 200 * room + 220))] for room in range(3)
    ]


@pytest.mark.parametrize("shape", [dense_halves, large_rooms])
def test_detects_communities_despite_low_initial_modularity_gain(spark, shape):
    conversations = shape()
    actual = collect_rows(
        network.participant_communities(make_messages_df(spark, conversations))
    )
    assert (
        modularity(
            count_contacts(conversations),
            {sender: label for sender, label, _ in actual},
        )
        > 0.44
    )
