"""Communities of high modularity among the members of overlapping groups.

Two members are tied as strongly as the number of groups they share. The method is that of Blondel
et al. (2008): move members to the community that gains most, then treat communities as members and
repeat. It runs on the (group, member) rows, so a group of n members costs n rows and not n squared
edges. To that end all members of a group vote with their community, and the group pulls each member
towards the winner among the communities other than its own. The modularity by which a sweep is kept
or undone is exact, over all ties.

Every choice is made on whole numbers or by a hash, so the same input gives the same split. Groups
and members are numbered once, so that the rows which every sweep shuffles hold no names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.concurrency import run_together
from threadtrace.operators.running import with_group_totals
from threadtrace.operators.slices import Slices, by_hash
from threadtrace.sources.workspace import materialize, release, scratch

# A level ends when a sweep gains little and few members still want to move. The gain alone would
# mislead: in a dense network the first sweeps gain next to nothing.
_SMALL_GAIN = 0.015
_FEW_RESTLESS = 0.15
# It also ends when setbacks have thinned the draw so far that hardly anyone would be let through.
_FEW_MOVERS = 0.03
# No further level is tried after one that added less than this share of the modularity.
_SMALL_LEVEL_SHARE = 0.15


@dataclass(frozen=True)
class _Network:
    """``seats`` has a row per ``group`` and ``member``, standing for ``weight`` people.

    ``names`` has each member's ``name``, from which its draws are hashed. A community has the
    number of a member. ``slices`` cuts the groups that are too large for one task.
    """

    seats: DataFrame
    names: DataFrame
    slices: Slices | None
    total_degree: int
    total_weight: int


@dataclass(frozen=True)
class _Split:
    """``labels`` (member, degree, community), and the totals that follow from them."""

    labels: DataFrame
    ties: DataFrame
    volumes: DataFrame
    modularity: float
    restless_share: float


def find_communities(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give a ``community`` to each ``member`` that shares a group (``keys``) with another.

    ``memberships`` holds distinct rows and should be materialized. A community never reaches beyond
    a connected set of members.
    """
    with scratch(memberships.sparkSession) as work:
        return work.keep(_search(memberships, keys))


def _search(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    network = _numbered(memberships, keys)
    assigned = network.seats.selectExpr("member", "member AS community").distinct()
    while network.total_degree:
        split, gain = _improve(network)
        renamed = split.labels.selectExpr("member AS community", "community AS merged")
        assigned = assigned.join(renamed, "community").selectExpr(
            "member", "merged AS community"
        )
        if gain <= _SMALL_LEVEL_SHARE * max(split.modularity, 0):
            break
        network = _merged(network, split)
    return (
        assigned.join(network.names, "member")
        .join(
            network.names.selectExpr("member AS community", "name AS label"),
            "community",
        )
        .selectExpr("name AS member", "label AS community")
    )


def _numbered(memberships: DataFrame, keys: Sequence[str]) -> _Network:
    number = F.monotonically_increasing_id()
    # Numbers in the order of the names, so that no choice depends on how the rows are laid out.
    names = memberships.selectExpr("member AS name").distinct().orderBy("name")
    names = materialize(names.withColumn("member", number))
    sizes = memberships.groupBy(*keys).count().filter("count > 1")
    seats = materialize(
        memberships.select(*keys, F.col("member").alias("_name"))
        .join(materialize(sizes.withColumn("_group", number)), list(keys))
        .selectExpr("_group AS group", "_name AS name", "count - 1 AS degree")
        .join(names, "name")
        .selectExpr("group", "member", "1L AS weight", "degree")
    )
    totals = seats.selectExpr("sum(degree)", "sum(weight)").first()
    return _Network(seats, names, by_hash(seats, ["group"], "member"), *totals)


def _merged(network: _Network, split: _Split) -> _Network:
    """The network whose members are the communities of ``split``."""
    seats = (
        network.seats.join(split.labels.select("member", "community"), "member")
        .groupBy("group", F.expr("community AS member"))
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(degree) AS degree"))
    )
    return replace(network, seats=materialize(seats))


def _improve(network: _Network) -> tuple[_Split, float]:
    """Start with every member alone and sweep until settled; returns the split and its gain."""
    alone = network.seats.groupBy("member").agg(F.expr("sum(degree) AS degree"))
    labels = alone.selectExpr("*", "member AS community", "false AS restless")
    best = start = _evaluate(network, labels, 0)
    setbacks = 0
    for number in count():
        swept = _evaluate(network, _sweep(network, best, number, setbacks), number + 1)
        gain = swept.modularity - best.modularity
        best, beaten = (swept, best) if gain > 0 else (best, swept)
        release(beaten.labels, beaten.ties, beaten.volumes)
        setbacks += gain <= 0
        restless = swept.restless_share
        few_would_move = (
            restless < _FEW_RESTLESS or restless / 2**setbacks < _FEW_MOVERS
        )
        if gain < _SMALL_GAIN and few_would_move:
            break
        if gain <= 0:
            release(best.ties)
            best = replace(
                best, ties=materialize(_ties(network, best.labels, number + 1))
            )
    release(best.ties, best.volumes)
    return best, best.modularity - start.modularity


def _evaluate(network: _Network, labels: DataFrame, next_sweep: int) -> _Split:
    labels = materialize(labels)
    ties = _ties(network, labels, next_sweep)
    lots = network.names.selectExpr("member AS community", "xxhash64(name) AS lot")
    volumes = (
        labels.groupBy("community")
        .agg(
            F.expr("sum(degree) AS volume"),
            F.expr("sum(if(restless, degree, 0)) AS restless"),
        )
        .join(lots, "community")
    )
    ties, volumes = run_together(
        labels.sparkSession, lambda: materialize(ties), lambda: materialize(volumes)
    )
    pairs, chance_pairs, restless = (
        ties.unionByName(volumes, allowMissingColumns=True)
        .selectExpr(
            "sum(CAST(weight AS DECIMAL(19)) * present)",
            "sum(CAST(volume AS DECIMAL(19)) * volume)",
            "sum(restless)",
        )
        .first()
    )
    total = network.total_degree
    modularity = (int(pairs) - network.total_weight) / total - int(
        chance_pairs
    ) / total**2
    return _Split(labels, ties, volumes, modularity, restless / total)


def _sweep(network: _Network, split: _Split, number: int, setbacks: int) -> DataFrame:
    """New labels: each member picks the best of its community and those its groups vote for."""
    sizes = split.volumes.selectExpr(
        "community", "struct(volume, lot, community AS option) AS size"
    )

    def offer(ties: str, others: str) -> str:
        return f"struct({ties} - degree / {network.total_degree}L * ({others}) AS gain, size)"

    wishes = (
        split.ties.groupBy("member", "degree", F.expr("option AS community"))
        .agg(
            F.expr("sum(weight * (present - weight)) AS staying"),
            F.expr("sum(weight * pull) AS leaving"),
        )
        .join(sizes, "community")
        .groupBy("member")
        .agg(
            F.expr("sum(staying) AS staying"),
            F.expr(
                f"max(if(leaving > 0, {offer('leaving', 'size.volume')}, NULL)) AS other"
            ),
        )
    )
    # If all moved at once, neighbours would swap places for ever. So a move is let through only if
    # it leads to a larger community or wins a draw, and after each setback fewer draws win.
    wins_draw = (
        f"pmod(xxhash64(name, {number}), {2 ** max(setbacks, 1)}) = 0 AS wins_draw"
    )
    may_move = (
        "wins_draw" if setbacks else f"best.size > size OR ({number} > 0 AND wins_draw)"
    )
    return (
        split.labels.join(sizes, "community")
        .join(wishes, "member")
        .join(network.names.selectExpr("member", wins_draw), "member")
        .withColumn(
            "best",
            F.expr(f"greatest(other, {offer('staying', 'size.volume - degree')})"),
        )
        .selectExpr(
            "member",
            "degree",
            f"if({may_move}, best.size.option, community) AS community",
            "best.size != size AS restless",
        )
    )


def _ties(network: _Network, labels: DataFrame, number: int) -> DataFrame:
    """Per seat: how many of its community are ``present`` in its group, and the ``pull`` away.

    That is how many are there of the strongest other community, its ``option``. Without any other,
    the option is its own community and the pull is 0.
    """
    # A tied vote is decided by a new draw in every sweep.
    draws = network.names.selectExpr(
        "member AS community", f"xxhash64(name, {number}) AS draw"
    )
    seated = network.seats.drop("degree").join(
        labels.join(draws, "community"), "member"
    )
    whole = seated.filter(~network.slices.large) if network.slices else seated
    voted = _with_votes(whole.repartition("group"), None)
    if network.slices:
        voted = voted.unionByName(
            _with_votes(seated.filter(network.slices.large), network.slices)
        )
    rival = "if(winner.community = community, runner_up, winner)"
    return voted.selectExpr(
        "member",
        "degree",
        "weight",
        "present",
        f"coalesce({rival}.community, community) AS option",
        f"coalesce(-{rival}.place, 0) AS pull",
    )


def _with_votes(seated: DataFrame, slices: Slices | None) -> DataFrame:
    """Add ``present``, and the ``winner`` and ``runner_up`` among the communities in the group."""
    standing = "struct(-present AS place, draw, community)"
    beaten = f"if(community = winner.community, NULL, {standing})"
    seated = with_group_totals(
        seated, ["group", "community"], slices, present=(F.sum, "weight")
    )
    seated = with_group_totals(seated, ["group"], slices, winner=(F.min, standing))
    return with_group_totals(seated, ["group"], slices, runner_up=(F.min, beaten))
