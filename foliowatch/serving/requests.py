"""Request parameter validation for the six serving endpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from foliowatch.functions.clock import DAY, shift_time

ENDPOINTS = (
    "domains",
    "user_pages",
    "page",
    "domain_pages",
    "hourly_report",
    "editor_patterns",
)
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
DEFAULT_RANGE_SECONDS = DAY


class InvalidRequestError(ValueError):
    """Raised when a request's parameters are invalid for its endpoint."""


@dataclass(frozen=True)
class IntParameterRule:
    """Default value and inclusive bounds for an integer parameter."""

    name: str
    default: int
    least: int = 1
    greatest: int = 2**31 - 1

    def violated(self) -> Column:
        """Return a boolean column that is true where this parameter is out of range."""
        return ~col(self.name).between(self.least, self.greatest)

    def resolve(self, value: int | None) -> int:
        """Validate and return ``value``, or return the default if it is None."""
        if value is None:
            return self.default
        if not self.least <= value <= self.greatest:
            raise InvalidRequestError(
                f"{self.name} must lie between {self.least} and {self.greatest}, not {value}"
            )
        return value


ROW_LIMIT = IntParameterRule("row_limit", default=100, greatest=1000)
HOURS_BACK = IntParameterRule("hours_back", default=6, greatest=168)
MIN_PAGES = IntParameterRule("min_pages", default=5)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply parameter defaults and add a ``verdict`` column with the first validation error, or ``ok``."""
    with_defaults = requests.fillna(
        {rule.name: rule.default for rule in (ROW_LIMIT, HOURS_BACK, MIN_PAGES)}
    ).withColumns(
        {
            "from_ts": coalesce(
                "from_ts", shift_time("requested_at", -DEFAULT_RANGE_SECONDS)
            ),
            "to_ts": coalesce("to_ts", "requested_at"),
        }
    )
    endpoint_in = col("endpoint").isin
    missing_param = (
        (endpoint_in("user_pages") & col("user_name").isNull())
        | (endpoint_in("page") & col("page_id").isNull())
        | (endpoint_in("domain_pages", "hourly_report") & col("domain").isNull())
    )
    out_of_range = (
        (endpoint_in("user_pages", "domain_pages") & ROW_LIMIT.violated())
        | (endpoint_in("hourly_report") & HOURS_BACK.violated())
        | (endpoint_in("editor_patterns") & MIN_PAGES.violated())
    )
    validation_result = (
        when(col("endpoint").isNull() | ~endpoint_in(*ENDPOINTS), "unknown_endpoint")
        .when(missing_param, "missing_parameter")
        .when(
            endpoint_in("page") & ~col("page_id").rlike(rf"\A{UUID_PATTERN}\z"),
            "bad_id",
        )
        .when(out_of_range, "out_of_range")
        .when(
            endpoint_in("domain_pages") & (col("from_ts") >= col("to_ts")),
            "bad_time_range",
        )
        .otherwise("ok")
    )
    return with_defaults.withColumn("verdict", validation_result)


def filter_valid_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the valid requests for the given endpoints, with defaults applied."""
    return validate_requests(requests.filter(col("endpoint").isin(*endpoints))).filter(
        col("verdict") == "ok"
    )
