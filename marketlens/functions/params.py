"""Column functions over the nested parameter bag and other raw fields.

The bag is ``array<struct<key, value: struct<string_value, int_value,
double_value>>>``. A lookup takes the first entry whose key matches exactly and
reads one typed slot, so a value stored in another slot reads as NULL. All of
these are plain Catalyst expressions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_SLOT = "int_value"
STRING_SLOT = "string_value"
DOUBLE_SLOT = "double_value"

# Parameters lifted into the staging models, with the slot each is read from.
STAGED_PARAMS = {
    "ga_session_id": INT_SLOT,
    "ga_session_number": INT_SLOT,
    "page_location": STRING_SLOT,
    "campaign": STRING_SLOT,
    "source": STRING_SLOT,
    "medium": STRING_SLOT,
    "engagement_time_msec": INT_SLOT,
    "transaction_id": STRING_SLOT,
    "value": INT_SLOT,
    "currency": STRING_SLOT,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(key: str, slot: str, params: Column | str = "event_params") -> Column:
    """Slot ``slot`` of the first bag entry keyed exactly ``key``; NULL if none.

    ``array_position`` is code-generated and stops at the first match; ``get``
    returns NULL for position 0 (no match) instead of raising.
    """
    bag = _col(params)
    position = F.array_position(F.transform(bag, lambda p: p["key"]), F.lit(key))
    return F.get(bag, position - 1)["value"][slot]


def has_any_param(keys: list[str], params: Column | str = "event_params") -> Column:
    """True when some bag entry carries one of ``keys``, whatever its value."""
    wanted = list(keys)
    return F.coalesce(
        F.exists(_col(params), lambda p: p["key"].isin(wanted)), F.lit(False)
    )


def export_date(text: Column | str = "event_date") -> Column:
    """The export day parsed from ``yyyyMMdd`` text; NULL for any other text."""
    t = _col(text)
    return F.when(F.length(t) == 8, F.try_to_date(t, "yyyyMMdd"))


def event_time(micros: Column | str = "event_timestamp") -> Column:
    """Epoch microseconds (UTC) as a timestamp."""
    return F.timestamp_micros(_col(micros))
