"""Split a daily time series into piecewise-constant segments."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps the test statistic finite for a series that is constant on both sides of a change.
MIN_DISPERSION = 0.01
CHANGE_POINT_SCHEMA = """
    sender_email string, metric string, step long, steps long, days_before long, days_after long,
    level_before double, level_after double, strength double
"""


@dataclass(frozen=True)
class ChangeRules:
    """Change point detection thresholds for segment duration and effect size.

    ``min_strength`` is in standard deviations. ``false_discovery_rate`` bounds the expected share
    of reported changes that are false positives, regardless of the number of senders.
    """

    min_days: int = 14
    max_episode_days: int = 35
    min_ratio: float = 1.5
    min_messages_per_day: float = 0.5
    min_share: float = 0.05
    min_strength: float = 4.0
    false_discovery_rate: float = 0.01

    def __post_init__(self) -> None:
        if self.min_days < 1:
            raise ValueError(f"min_days must be at least 1, not {self.min_days}")

    def differ(self, metric: str, a: float, b: float) -> bool:
        min_difference = (
            self.min_messages_per_day if metric == "volume" else self.min_share
        )
        return abs(a - b) >= min_difference and max(a, b) >= self.min_ratio * min(a, b)


def detect_persistent_changes(series: pd.DataFrame, rules: ChangeRules) -> pd.DataFrame:
    """Return the change points of one series as ``CHANGE_POINT_SCHEMA`` rows.

    ``series`` contains only active days; missing days are filled with zero. A change is dropped as
    transient if the series returns to an earlier level within ``max_episode_days``.
    """
    sender, metric, steps = series.loc[0, ["sender_email", "metric", "steps"]]
    values, levels = np.zeros((2, steps))
    values[series.step - 1], levels[series.step - 1] = series.value, series.level
    bounds, strengths = _segment(values, levels, metric, rules)
    means = [levels[start:end].mean() for start, end in pairwise(bounds)]
    lengths = np.diff(bounds)

    def is_persistent(i: int) -> bool:
        return all(
            rules.differ(metric, means[earlier], means[later])
            for earlier, later in product(range(i), range(i, len(means)))
            if bounds[later] - bounds[earlier + 1] <= rules.max_episode_days
        )

    change_stats = zip(pairwise(lengths), pairwise(means), strengths)
    return pd.DataFrame(
        (
            sender,
            metric,
            bounds[i] + 1,
            steps,
            *segment_lengths,
            *segment_means,
            strength,
        )
        for i, (segment_lengths, segment_means, strength) in enumerate(change_stats, 1)
        if is_persistent(i)
    )


def _segment(
    values: np.ndarray, levels: np.ndarray, metric: str, rules: ChangeRules
) -> tuple[list[int], list[float]]:
    """Return the segment boundaries and the strength of each interior boundary.

    One change can mask another, so the series is first split as far as possible. Each boundary is
    then re-optimized between its neighbours and the weakest is pruned, until all satisfy ``rules``.
    """
    bounds = [
        0,
        *_split_recursively(values, 0, len(values), rules.min_days),
        len(values),
    ]
    while True:
        strengths, candidates = [], []
        for i in range(1, len(bounds) - 1):
            start, end = bounds[i - 1], bounds[i + 1]
            bounds[i], strength = _find_best_split(values, start, end, rules.min_days)
            levels_differ = rules.differ(
                metric, levels[start : bounds[i]].mean(), levels[bounds[i] : end].mean()
            )
            strengths.append(strength)
            candidates.append(
                (levels_differ and strength >= rules.min_strength, strength, i)
            )
        all_valid, _, weakest_index = min(candidates, default=(True, 0, 0))
        if all_valid:
            return bounds, strengths
        del bounds[weakest_index]


def _split_recursively(
    values: np.ndarray, start: int, end: int, min_days: int
) -> Iterator[int]:
    if end - start >= 2 * min_days:
        split_index, _ = _find_best_split(values, start, end, min_days)
        yield from _split_recursively(values, start, split_index, min_days)
        yield split_index
        yield from _split_recursively(values, split_index, end, min_days)


def _find_best_split(
    values: np.ndarray, start: int, end: int, min_days: int
) -> tuple[int, float]:
    """Return the best split index and the square root of its quasi-Poisson likelihood ratio."""
    segment = values[start:end]
    total = segment.sum()
    days_before = np.arange(min_days, len(segment) - min_days + 1)
    if not total:
        return (start + end) // 2, 0.0
    prefix_sums = segment.cumsum()[days_before - 1]
    sums = np.array([prefix_sums, total - prefix_sums])
    days = np.array([days_before, len(segment) - days_before])
    gain = (sums * np.log(np.maximum(sums / days, 1e-12) / segment.mean())).sum(axis=0)
    dispersion = (segment @ segment - (sums * sums / days).sum(axis=0)) / total
    strengths = np.sqrt(2 * gain.clip(0) / dispersion.clip(MIN_DISPERSION)).round(6)
    tied = np.flatnonzero(strengths == strengths.max())
    return start + int(days_before[tied[len(tied) // 2]]), float(strengths.max())
