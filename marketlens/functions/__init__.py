"""Column-level functions: parameter lookups, date parsing, ratios and picks."""

from marketlens.functions.columns import (
    earliest_non_null,
    is_finite,
    latest_non_null,
    money_sum,
    safe_ratio,
)
from marketlens.functions.params import (
    event_param,
    event_time,
    export_date,
    has_any_param,
)

__all__ = [
    "earliest_non_null",
    "event_param",
    "event_time",
    "export_date",
    "has_any_param",
    "is_finite",
    "latest_non_null",
    "money_sum",
    "safe_ratio",
]
