"""Detect persistent change points in each participant's daily behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.models.segmentation import (
    CHANGE_POINT_SCHEMA,
    MIN_DISPERSION,
    ChangeRules,
    detect_persistent_changes,
)
from threadtrace.operators.numbering import with_position
from threadtrace.plans.participants import daily_activity
from threadtrace.sources.workspace import materialize, scratch

# A series has at most one row per day, so the date range bounds its window and group sizes.
_SERIES = ["sender_email", "metric"]
# Segment any series that reaches this fraction of min_strength, because a second change point
# lowers the test statistic of the first.
_SEGMENTATION_SCREEN_RATIO = 0.75


def behavior_change_points(
    messages: DataFrame, rules: ChangeRules = ChangeRules()
) -> DataFrame:
    """Return persistent changes per sender and ``metric``, with the mean levels before and after.

    ``volume`` is messages per day, over all days on which any sender was active; this prevents a
    few outlier dates from adding decades of empty days. ``off_hours_share`` and ``deletion_rate``
    are computed over the sender's own active days. The observations are days rather than messages,
    because messages within an exchange are highly correlated.

    ``change_date`` is the first day at the new level. Transient episodes are excluded.
    ``p_value`` is the probability that a stationary series has an equally strong split anywhere.
    Only changes that remain significant after correcting for the number of series are returned
    (Benjamini and Hochberg, 1995).
    """
    with scratch(messages.sparkSession) as workspace:
        daily = materialize(daily_activity(messages))
        calendar = with_position(daily.select("day").distinct(), F.asc("day"))
        series = materialize(_build_daily_series(daily, calendar))
        best_splits = materialize(_find_best_splits(series, rules.min_days))
        candidates = best_splits.where(
            F.col("strength") >= _SEGMENTATION_SCREEN_RATIO * rules.min_strength
        )
        changes = (
            series.join(candidates, _SERIES, "left_semi")
            .groupBy(*_SERIES)
            .applyInPandas(
                lambda pdf: detect_persistent_changes(pdf, rules), CHANGE_POINT_SCHEMA
            )
            .withColumn("p_value", _split_p_value(rules.min_days))
        )
        significant = _filter_by_fdr(
            materialize(changes), best_splits.count(), rules.false_discovery_rate
        )
        return workspace.keep(_with_change_dates(significant, series, calendar))


def _filter_by_fdr(changes: DataFrame, tests: int, fdr: float) -> DataFrame:
    ranked = with_position(changes.select("p_value"), F.asc("p_value"))
    significant = ranked.where(F.col("p_value") * tests <= fdr * F.col("position"))
    return changes.where(
        F.col("p_value") <= significant.agg(F.max("p_value")).first()[0]
    )


def _with_change_dates(
    changes: DataFrame, series: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Map steps to dates. Only ``volume`` can change on a day that has no row in its series."""
    return (
        changes.join(series.select(*_SERIES, "step", "day"), [*_SERIES, "step"], "left")
        .join(
            calendar.selectExpr("position AS step", "day AS idle_day"), "step", "left"
        )
        .selectExpr(
            *_SERIES,
            "coalesce(day, idle_day) AS change_date",
            "if(level_after > level_before, 'up', 'down') AS direction",
            "level_before",
            "level_after",
            "days_before",
            "days_after",
            "strength",
            "p_value",
        )
    )


def _build_daily_series(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unpivot active days by metric: ``step`` of ``steps``, raw ``level`` and tested ``value``."""
    sender_window = Window.partitionBy("sender_email")
    return (
        daily.join(calendar, "day")
        .withColumns(
            {
                "all_days": F.lit(calendar.count()).cast("long"),
                "own_day": F.row_number()
                .over(sender_window.orderBy("day"))
                .cast("long"),
                "own_days": F.count("*").over(sender_window),
                "off_hours": F.expr("off_hours_count / message_count"),
                "deleted": F.expr("deleted_count / message_count"),
            }
        )
        .selectExpr(
            "sender_email",
            "day",
            """stack(3,
                'volume', position, all_days, double(message_count), log1p(message_count),
                'off_hours_share', own_day, own_days, off_hours, off_hours,
                'deletion_rate', own_day, own_days, deleted, deleted
            ) AS (metric, step, steps, level, value)""",
        )
    )


def _find_best_splits(series: DataFrame, min_days: int) -> DataFrame:
    """Score the best split of each series. Only splits adjacent to an active day can be optimal."""
    series_window = Window.partitionBy(*_SERIES)
    running_window = series_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        series.withColumns(
            {
                "sum": F.sum("value").over(running_window),
                "total": F.sum("value").over(series_window),
                "squares": F.expr("sum(value * value)").over(series_window),
            }
        )
        .selectExpr(
            "*",
            "stack(2, step - 1, sum - value, step, sum) AS (days_before, sum_before)",
        )
        .withColumn("days_after", F.expr("steps - days_before"))
        .where(f"total > 0 AND least(days_before, days_after) >= {min_days}")
        .selectExpr(
            "*",
            "try_divide(sum_before, days_before) AS mean_before",
            "try_divide(total - sum_before, days_after) AS mean_after",
        )
        .groupBy(*_SERIES)
        .agg(F.max(_split_statistic()).alias("strength"))
    )


def _split_statistic() -> Column:
    """Return the square root of a quasi-Poisson likelihood ratio, robust to sparse activity."""
    sides = ("before", "after")
    gain = " + ".join(
        f"nvl(days_{s} * mean_{s} * ln(mean_{s} * steps / total), 0)" for s in sides
    )
    explained = " + ".join(f"days_{side} * pow(mean_{side}, 2)" for side in sides)
    dispersion = f"greatest((squares - ({explained})) / total, {MIN_DISPERSION})"
    return F.expr(f"round(sqrt(greatest(2 * ({gain}), 0) / {dispersion}), 6)")


def _split_p_value(min_days: int) -> Column:
    """Return the p-value of the best split, assuming no change (Miller and Siegmund, 1982)."""
    density = "exp(-strength * strength / 2) / sqrt(2 * pi())"
    search_factor = f"2 * ln(steps / {min_days} - 1)"
    p_value = (
        f"{density} * ((strength - 1 / strength) * {search_factor} + 4 / strength)"
    )
    return F.expr(f"if(strength > 1, least({p_value}, 1), 1)")
