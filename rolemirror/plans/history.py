"""Derive assignment history from the archive of weekly files.

Each assignment is reduced to a bitmap with one bit per archived week. A single aggregation then
replaces both week-over-week joins and window functions, and its state has a fixed size regardless
of how often an assignment appears.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    transform,
    try_element_at,
)

from rolemirror.config import SyncConfig
from rolemirror.plans.roster import ASSIGNMENT_KEY, get_valid_mentions


def list_archived_weeks(archive: DataFrame) -> list[date]:
    """Return the sorted weeks that have at least one row, even if no row names a user."""
    return sorted(week for (week,) in archive.select("week_date").distinct().collect())


def _collect_assignment_weeks(archive: DataFrame, config: SyncConfig) -> DataFrame:
    """Return one row per assignment with the weeks in which it appears.

    ``calendar`` lists all archived weeks, and ``held`` has the assignment's 1-based indexes into
    it, in ascending order.
    """
    weeks = list_archived_weeks(archive)
    calendar = lit(weeks).cast("array<date>")
    with_week_no = archive.withColumn(
        "week_no", array_position(calendar, col("week_date"))
    )
    bitmap_words = [
        expr(
            f"bit_or(if(week_no div 64 = {word_index}, shiftleft(1L, week_no % 64), 0L))"
        )
        for word_index in range(len(weeks) // 64 + 1)
    ]
    active_weeks = expr(
        "filter(sequence(0, size(calendar)), n -> getbit(bits[int(n / 64)], n % 64) = 1)"
    )
    return (
        get_valid_mentions(with_week_no, config)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(array(*bitmap_words).alias("bits"), calendar.alias("calendar"))
        .withColumn("held", active_weeks)
    )


def _build_validity_periods(archive: DataFrame, config: SyncConfig) -> DataFrame:
    """Return each assignment's periods of consecutive weeks. ``opens`` is the first week's index."""
    next_weeks = transform("held", lambda week_no: week_no + 1)
    periods = arrays_zip(
        array_except("held", next_weeks).alias("opens"),
        array_except(next_weeks, "held").alias("closes"),
    )
    return (
        _collect_assignment_weeks(archive, config)
        .select(*ASSIGNMENT_KEY, "calendar", inline(periods))
        .withColumn("valid_from", try_element_at("calendar", "opens"))
        .withColumn("valid_to", try_element_at("calendar", "closes"))
    )


def assignment_history(archive: DataFrame, config: SyncConfig) -> DataFrame:
    """Return each assignment's validity periods. ``valid_to`` is exclusive, and null if current."""
    return _build_validity_periods(archive, config).selectExpr(
        *ASSIGNMENT_KEY, "valid_from", "valid_to", "bigint(closes - opens) AS weeks"
    )


def weekly_assignment_changes(archive: DataFrame, config: SyncConfig) -> DataFrame:
    """Return the assignments ``added`` or ``removed`` each week, relative to the previous week."""
    change_dates = _build_validity_periods(archive, config).selectExpr(
        *ASSIGNMENT_KEY,
        "if(opens > 1, valid_from, NULL) AS added",
        "valid_to AS removed",
    )
    changes = change_dates.unpivot(
        list(ASSIGNMENT_KEY), None, "change_type", "week_date"
    )
    return changes.dropna().select("week_date", *ASSIGNMENT_KEY, "change_type")


def pending_assignment_age(
    pending: DataFrame, archive: DataFrame, config: SyncConfig
) -> DataFrame:
    """Return the first week and number of weeks in which each pending assignment was requested."""
    ages = _collect_assignment_weeks(archive, config).selectExpr(
        *ASSIGNMENT_KEY,
        "bigint(size(held)) AS weeks_wanted",
        "element_at(calendar, held[0]) AS first_week",
    )
    pending_keys = pending.select(*ASSIGNMENT_KEY, "username")
    return pending_keys.join(ages, list(ASSIGNMENT_KEY), "left").fillna(
        {"weeks_wanted": 0}
    )
