"""Column-level building blocks: validity rules, calendar helpers, rounding."""

from shoptrail.functions.validity import (
    MAX_TEXT_CHARS,
    SESSION,
    counted_transactions,
    counted_views,
    enforce_contract,
    rejection_reason,
    text_fits,
    transaction_ok,
    view_ok,
)
from shoptrail.functions.calendar import (
    epoch_day,
    event_date,
    hour_of_day,
    utc_date_of_timestamp,
    week_start,
)

__all__ = [
    "MAX_TEXT_CHARS",
    "SESSION",
    "counted_transactions",
    "counted_views",
    "enforce_contract",
    "rejection_reason",
    "epoch_day",
    "event_date",
    "hour_of_day",
    "text_fits",
    "transaction_ok",
    "utc_date_of_timestamp",
    "view_ok",
    "week_start",
]
