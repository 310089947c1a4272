"""Assembly of the lazy models from a folder of exports.

An ``ExportModels`` binds a session to an input folder and hands out the staging
models, the fact and the customer dimension as lazy DataFrames. Nothing is
computed until a job writes or returns a result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import campaigns, customers, staging
from marketlens.session import checkpoint_root, configure_session, workspace_dir
from marketlens.sources.events import read_events, read_launch_calendar

@dataclass(frozen=True)
class Launch:
    """One planned launch to evaluate."""

    launch_id: int
    field: str
    value: str
    launch_date: dt.date
    outcome: str
    period: str


class LazyModels(Mapping):
    """Named DataFrames built on first access, then reused.

    Building a plan costs round trips to the JVM per column expression, so a
    job pays only for the models it reads.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class ExportModels:
    """Lazy models over ``<source_dir>/web_events.parquet`` and friends.

    ``events`` takes the place of the daily export, ``as_of`` is the day that
    recency counts from (default: today), and ``launch`` is the one that the
    single-launch jobs evaluate (default: the calendar's first).
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        events: DataFrame | None = None,
        as_of: dt.date | None = None,
        launch: Launch | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        checkpoint_root(spark)
        self.source_dir = source_dir.rstrip("/")
        self.events_path = f"{self.source_dir}/web_events.parquet"
        self.events = events
        self.as_of = as_of
        self.launch = launch

    def path(self, *parts: str) -> str:
        """A folder in the shared workspace for this input."""
        return workspace_dir(self.spark, self.source_dir, *parts)

    @cached_property
    def raw(self) -> DataFrame:
        """The events given, or else those of the daily export."""
        return self.events if self.events is not None else read_events(self.spark, self.events_path)

    @cached_property
    def intraday_raw(self) -> DataFrame:
        return read_events(self.spark, f"{self.source_dir}/intraday_events.parquet")

    @cached_property
    def launch_calendar(self) -> DataFrame:
        return read_launch_calendar(self.spark, f"{self.source_dir}/launch_calendar.parquet")

    @cached_property
    def models(self) -> LazyModels:
        return LazyModels(
            {
                "stg_events": lambda: staging.stg_events(self.raw),
                "stg_sessions": lambda: staging.stg_sessions(self.raw),
                "stg_purchases": lambda: staging.stg_purchases(self.raw),
                "stg_traffic_touches": lambda: staging.stg_traffic_touches(self.raw),
            }
        )

    def fact(self, null_safe: bool = False) -> DataFrame:
        return campaigns.build_fact(self.models, null_safe=null_safe)

    @cached_property
    def clean(self) -> DataFrame:
        return campaigns.clean_fact(self.fact())

    def customers(self, as_of: dt.date | None = None) -> DataFrame:
        return customers.build_customers(self.models, as_of or self.as_of)

    def customer_load(self, as_of: dt.date | None = None) -> DataFrame:
        return customers.customer_load(self.customers(as_of))
