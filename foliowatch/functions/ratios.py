"""Ratio and percentage expressions used in reports and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, greatest, lit, nullifzero


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimals. Return null if the denominator is 0.

    Uses integer arithmetic to avoid floating-point error on ties such as 1.005.
    """
    hundredths = call_function(
        "div", 200 * numerator + denominator, nullifzero(2 * denominator)
    )
    return hundredths / 100


def bot_human_ratio(bot_pages: Column, human_pages: Column) -> Column:
    """Return the ratio of bot pages to human pages, or the bot page count if there are no human pages."""
    return rounded_ratio(bot_pages, greatest(human_pages, lit(1)))


def bot_percent(bot_pages: Column, human_pages: Column) -> Column:
    """Return bot pages as a percentage of pages with a non-null bot flag, or null if there are none."""
    return rounded_ratio(100 * bot_pages, bot_pages + human_pages)


def percent_text(percent: Column) -> Column:
    """Format a rounded percentage with one or two decimals: ``50.0%``, ``33.33%``."""
    return concat(percent.cast("string"), lit("%"))
