"""Default business parameters and the run context passed to every load."""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc

# The analysis clock: jobs take it as an argument instead of reading the wall clock.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# A user with at least this many orders is a subscriber.
MIN_ORDERS_FOR_SUBSCRIBER = 2
# Days without an order after which a buyer counts as churned.
CHURN_INACTIVITY_DAYS = 90
# Lifetime revenue thresholds of the value segments: high_value, standard (else low_value).
HIGH_VALUE_REVENUE = 500
STANDARD_REVENUE = 150
# Incremental loads reprocess this many days before the run date.
LOOKBACK_DAYS = 3
# The calendar spine of dim_date; the end date itself is excluded.
DATE_SPINE_START = dt.date(2018, 1, 1)
DATE_SPINE_END = dt.date(2030, 12, 31)


def as_timestamp(value: dt.date | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime for a date (midnight) or a naive/aware datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def as_date(value: dt.date | dt.datetime) -> dt.date:
    """The UTC calendar date of a date or datetime."""
    if isinstance(value, dt.datetime):
        return as_timestamp(value).astimezone(UTC).date()
    return value


@dataclasses.dataclass(frozen=True)
class RunContext:
    """Identity of one warehouse run, stamped on the rows it writes."""

    run_id: str = "manual"
    run_ts: dt.datetime = dataclasses.field(default_factory=lambda: as_timestamp(DEFAULT_AS_OF))
    environment: str = "dev"
    project: str = "ledgerline"

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_ts", as_timestamp(self.run_ts))
