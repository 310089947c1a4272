"""Continuously maintained sessions, customer totals and campaign fact.

Event files arriving in a landing folder are read with Structured Streaming.
Each micro-batch is reduced to mergeable partial aggregates at the finest
grain a later merge needs (session keys, transaction keys, label groups) and
written to a folder named by its batch id. Spark's checkpoint records which
files each batch id covered, and a replayed batch overwrites its own folder,
so a stop and restart neither loses nor double-counts an event.

Each run lands only the export dates whose events changed since they were
last landed, whole and under a new version. Partials keep the date text and
version of their events, and reads use the newest finished version of each
date, so a corrected, replaced or withdrawn date corrects the tables.

The current tables are read by merging these partials: sums add, minima and
maxima combine, distinct keys are counted once. Compaction folds the batch
folders up to some id into one snapshot at the same partial grain, so a read
takes the newest complete snapshot plus only the later batches and its cost
stops growing with the number of micro-batches. Because sessions are merged
before they are dated and labelled, a late event for an earlier session moves
that session's start or labels and so updates earlier fact dates too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import MONEY_DECIMAL
from marketlens.functions.params import event_time
from marketlens.operators import campaigns, staging
from marketlens.session import is_written, list_subfolders
from marketlens.sources.fact_store import changed_days, daily_digests, sum_digests, with_digests
from marketlens.sources.schemas import FACT_COLUMNS, GRAIN, RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA

#: Which landed file set an event came from; part of the key of every partial aggregate.
LANDED = ["landed_day", "landed_version"]
LABEL_FIELDS = ["source", "medium", "campaign", "device_category", "country"]


# --- partial aggregates of one micro-batch -------------------------------------------


def session_partials(raw: DataFrame) -> DataFrame:
    """Per (user, session id) and labels seen together: time range, counts and (time, value) per non-NULL label.

    Grouping by the labels leaves only numbers to aggregate, which Spark does by hashing.
    The earliest label per session is picked in the merge, where far fewer rows are sorted.
    """
    ev = staging.session_events(raw, LANDED).where(F.col("ga_session_id").isNotNull())
    alike = ev.groupBy(*LANDED, *staging.SESSION_KEY, *LABEL_FIELDS).agg(
        F.min("event_ts").alias("start"),
        F.max("event_ts").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("pageviews"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count("event_ts").alias("timed"),
    )
    first_ts = F.when(F.col("timed") == F.col("events"), F.col("start"))  # an event without a time comes first
    firsts = [
        F.when(F.col(c).isNotNull(), F.struct(first_ts.alias("ts"), F.col(c).alias("v"))).alias(f"first_{c}")
        for c in LABEL_FIELDS
    ]
    return alike.select(*LANDED, *staging.SESSION_KEY, "start", "end", "events", "pageviews", "purchases", *firsts)


def _by_session(partials: DataFrame) -> DataFrame:
    """Partials of a session side by side. It has few, so merging them before they are dealt out would only sort twice."""
    return partials.repartition(*staging.SESSION_KEY)


def merge_sessions(partials: DataFrame) -> DataFrame:
    """Sessions as ``stg_sessions`` builds them, from any set of session partials."""
    merged = _by_session(partials).groupBy(*staging.SESSION_KEY).agg(
        F.min("start").alias("session_start_ts"),
        F.max("end").alias("session_end_ts"),
        F.sum("events").alias("events_in_session"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("purchases").alias("purchases"),
        *[F.min(f"first_{c}").alias(f"first_{c}") for c in LABEL_FIELDS],
    )
    return merged.select(
        *staging.SESSION_KEY,
        "session_start_ts",
        "session_end_ts",
        "events_in_session",
        "pageviews",
        "purchases",
        F.col("first_source.v").alias("session_source"),
        F.col("first_medium.v").alias("session_medium"),
        F.col("first_campaign.v").alias("session_campaign"),
        F.col("first_device_category.v").alias("device_category"),
        F.col("first_country.v").alias("country"),
        F.floor(
            (F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")) / 1_000_000
        ).cast("bigint").alias("session_duration_sec"),
    )


def event_partials(raw: DataFrame) -> DataFrame:
    """Impressions and clicks per export date and labels."""
    return campaigns.daily_event_metrics(staging.stg_events(raw, LANDED), LANDED)


def _amounts(c: str) -> list[F.Column]:
    """What ``money_sum`` needs of an amount, in parts that can be added up later."""
    exact = F.col(c).try_cast(MONEY_DECIMAL)
    return [
        F.sum(exact).alias("revenue"), F.sum(F.col(c)).alias("plain_revenue"),
        F.count_if(F.col(c).isNotNull() & exact.isNull()).alias("no_amounts"),
    ]


AMOUNTS = ["revenue", "plain_revenue", "no_amounts"]


def _total_amount() -> F.Column:
    """The ``money_sum`` over all rows that the partials stand for."""
    return F.when(F.sum("no_amounts") > 0, F.sum("plain_revenue")).otherwise(F.sum("revenue").cast("double"))


def transaction_partials(raw: DataFrame) -> DataFrame:
    """Per export date, labels and transaction keys: line revenue and line count."""
    lines = staging.stg_purchases(raw, LANDED)
    return lines.groupBy(
        *LANDED,
        *GRAIN,
        "transaction_id",
        campaigns.inclusive_transaction_key(lines).alias("incl_key"),
    ).agg(
        *_amounts("line_revenue"), F.count(F.lit(1)).alias("lines")
    )


def user_partials(raw: DataFrame) -> DataFrame:
    """Per user: events, and per transaction id: line revenue (NULL id kept as a row)."""
    events = raw.groupBy(*LANDED, "user_pseudo_id").agg(F.count(F.lit(1)).alias("events"))
    lines = staging.stg_purchases(raw, LANDED)
    txns = lines.groupBy(*LANDED, "user_pseudo_id", "transaction_id").agg(*_amounts("line_revenue"))
    return events.select(
        *LANDED, "user_pseudo_id", "events", F.lit(None).cast("string").alias("transaction_id"),
        F.lit(False).alias("is_txn"),
    ).unionByName(
        txns.select(
            *LANDED, "user_pseudo_id", F.lit(0).cast("bigint").alias("events"), "transaction_id", *AMOUNTS,
            F.lit(True).alias("is_txn"),
        ),
        allowMissingColumns=True,
    )


# --- visits that end by inactivity ----------------------------------------------------

#: A visit ends after so many minutes without an event.
IDLE_MINUTES = 30


def visit_partials(raw: DataFrame) -> DataFrame:
    """Per user: stretches of events that follow each other before a visit would end.

    Events in the same window of that length always do, so they are counted where they
    are read, and only the windows have to be joined to visits.
    """
    events = raw.where(F.col("user_pseudo_id").isNotNull()).select(*LANDED, "user_pseudo_id", "event_name", event_time("event_timestamp").alias("ts"))
    return events.groupBy(*LANDED, "user_pseudo_id", F.window("ts", f"{IDLE_MINUTES} minutes")).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("pageviews"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
    ).drop("window")


def join_visits(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of the same ``keys`` joined where one starts before the other would end.

    A stretch counts as an event that lasts until its own end, so a late event can extend
    a visit or join two, in whatever order they arrived.
    """
    lasts = F.make_interval(mins=F.lit(IDLE_MINUTES), secs=((F.unix_micros("end") - F.unix_micros("start")) / 1_000_000).cast("decimal(18,6)"))
    return partials.groupBy(*keys, "user_pseudo_id", F.session_window("start", lasts)).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("events", "pageviews", "purchases")]
    ).drop("session_window")


def combine_visit_partials(partials: DataFrame) -> DataFrame:
    return join_visits(partials, LANDED)


# --- combining partials of one kind (compaction) ----------------------------------------


def combine_session_partials(partials: DataFrame) -> DataFrame:
    """Session partials of many batches as one partial per session."""
    return _by_session(partials).groupBy(*LANDED, *staging.SESSION_KEY).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("purchases").alias("purchases"),
        *[F.min(f"first_{c}").alias(f"first_{c}") for c in LABEL_FIELDS],
    )


def combine_event_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*LANDED, *GRAIN).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )


def combine_transaction_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*LANDED, *GRAIN, "transaction_id", "incl_key").agg(
        *[F.sum(c).alias(c) for c in AMOUNTS], F.sum("lines").alias("lines")
    )


def combine_user_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*LANDED, "user_pseudo_id", "transaction_id", "is_txn").agg(
        F.sum("events").alias("events"), *[F.sum(c).alias(c) for c in AMOUNTS]
    )


COMBINERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sessions": combine_session_partials,
    "events": combine_event_partials,
    "transactions": combine_transaction_partials,
    "users": combine_user_partials,
    "visits": combine_visit_partials,
}


# --- merges over all partials --------------------------------------------------------


def merge_fact(sessions: DataFrame, events: DataFrame, txns: DataFrame) -> DataFrame:
    """The null-safe campaign fact from merged sessions and event and transaction partials."""
    ev = events.groupBy(*GRAIN).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    tx = txns.groupBy(*GRAIN).agg(
        F.count_distinct("transaction_id").alias("conversions"),
        F.count_distinct("incl_key").alias("conversions_incl_null"),
        _total_amount().alias("revenue"),
    )
    sess = campaigns.daily_session_metrics(sessions)
    return campaigns.campaign_fact(ev, sess, tx, null_safe=True).select(*FACT_COLUMNS)


def merge_customer_totals(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with a session: sessions, events, distinct transactions and revenue."""
    per_user_sessions = sessions.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("sessions_count"))
    txn = users.where("is_txn").groupBy("user_pseudo_id", "transaction_id").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    totals = users.where(~F.col("is_txn")).groupBy("user_pseudo_id").agg(F.sum("events").alias("total_events"))
    bought = txn.groupBy("user_pseudo_id").agg(
        F.count("transaction_id").alias("purchases_count"),
        _total_amount().alias("total_revenue"),
    )
    return per_user_sessions.join(totals, "user_pseudo_id", "left").join(bought, "user_pseudo_id", "left").select(
        "user_pseudo_id",
        "sessions_count",
        "total_events",
        F.coalesce("purchases_count", F.lit(0)).cast("bigint").alias("purchases_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )


# --- the stream ----------------------------------------------------------------------

PartialBuilders = dict[str, Callable[[DataFrame], DataFrame]]

#: Landed bytes in one micro-batch. Each has fixed costs, and a session or user in several
#: of them has a partial in each, so a backlog is taken in few large ones.
BATCH_BYTES = 2 << 30


class Landing:
    """Event files in the order they arrived, one folder per version.

    ``root`` holds ``events/version=<n>/`` and ``record/version=<n>/``, which
    lists the dates of that version with their row counts and digests. A
    version counts once its record is finished; what a stopped run left of an
    unfinished one is never read back, and its number is not used again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.events_path = f"{root.rstrip('/')}/events"
        self.record_path = f"{root.rstrip('/')}/record"

    def _finished(self) -> list[str]:
        """The finished records."""
        paths = [f"{self.record_path}/version={v}" for v in _ids(list_subfolders(self.spark, self.record_path), "version=")]
        return [path for path in paths if is_written(self.spark, path)]

    def newest(self) -> DataFrame:
        """Newest finished version of each date text: landed_day, landed_version, rows, digest."""
        schema = "event_date string, rows bigint, digest decimal(38,0), version bigint"
        if finished := self._finished():
            found = self.spark.read.schema(schema).option("basePath", self.record_path).parquet(*finished)
        else:
            found = self.spark.createDataFrame([], schema)
        last = found.groupBy("event_date").agg(F.max(F.struct("version", "rows", "digest")).alias("last"))
        return last.select(
            F.col("event_date").alias("landed_day"), F.col("last.version").alias("landed_version"), "last.rows", "last.digest"
        )

    def land_changes(self, events: DataFrame) -> bool:
        """Land the dates of ``events`` that differ from what was landed last; False if none does.

        A date that vanished is recorded without rows. Events are written by the
        tasks that read them, so they never cross the network. The first time every
        date is new: events are then read once, and written with their digests.
        """
        events = events.select(*RAW_EVENT_COLUMNS)
        used = [i for path in (self.events_path, self.record_path) for i in _ids(list_subfolders(self.spark, path), "version=")]
        version = max(used, default=0) + 1
        landed = f"{self.events_path}/version={version}"
        if not self._finished():
            with_digests(events).write.parquet(landed)
            changes = sum_digests(self.spark.read.parquet(landed), "event_date").checkpoint()
            if changes.isEmpty():
                return False
        else:
            before = self.newest().withColumnRenamed("landed_day", "event_date")
            changes = changed_days(before, daily_digests(events, "event_date"), "event_date").checkpoint()
            if changes.isEmpty():
                return False
            days = F.broadcast(changes.select(F.col("event_date").alias("changed_day")))  # one row per export date
            changed = events.join(days, F.col("event_date").eqNullSafe(F.col("changed_day")), "left_semi")
            changed.write.parquet(landed)
        changes.coalesce(1).write.parquet(f"{self.record_path}/version={version}")
        return True


class IncrementalStore:
    """Partial aggregates of a stream of event files, one folder per micro-batch.

    ``root`` holds ``checkpoint/`` (stream progress), ``partials/<name>/``
    (one ``batch=<id>`` folder per micro-batch) and ``compacted/<name>/``
    (``upto=<id>`` snapshots, each equal to all batches up to that id).
    Compaction runs between stream runs, not during one.
    """

    def __init__(self, spark: SparkSession, root: str, landing: Landing, builders: PartialBuilders) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing
        self.builders = builders

    def partial_path(self, name: str) -> str:
        return f"{self.root}/partials/{name}"

    def snapshot_path(self, name: str, upto: int) -> str:
        return f"{self.root}/compacted/{name}/upto={upto}"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*RAW_EVENT_COLUMNS, F.col("event_date").alias("landed_day"), F.col("version").alias("landed_version"))
        for name, build in self.builders.items():
            build(raw).write.mode("overwrite").parquet(f"{self.partial_path(name)}/batch={batch_id}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every landed file that earlier runs have not processed.

        A micro-batch takes files up to ``BATCH_BYTES``, or the given number of files.
        """
        schema = T.StructType([*RAW_EVENT_SCHEMA.fields, T.StructField("version", T.LongType())])
        limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
        stream = self.spark.readStream.schema(schema).option(*limit).parquet(self.landing.events_path)
        query = (
            stream.writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def batch_ids(self, name: str) -> list[int]:
        """Ids of the batch folders written for ``name``."""
        return sorted(_ids(list_subfolders(self.spark, self.partial_path(name)), "batch="))

    def snapshot_id(self, name: str) -> int | None:
        """The highest batch id covered by a complete snapshot, if any.

        A snapshot counts only once its write has committed (``_SUCCESS``), so
        an interrupted compaction is ignored and later redone.
        """
        base = f"{self.root}/compacted/{name}"
        done = [
            i
            for i in _ids(list_subfolders(self.spark, base), "upto=")
            if is_written(self.spark, self.snapshot_path(name, i))
        ]
        return max(done) if done else None

    def _batches(self, name: str, after: int | None, upto: int | None = None) -> DataFrame | None:
        path = self.partial_path(name)
        ids = [i for i in self.batch_ids(name) if (after is None or i > after) and (upto is None or i <= upto)]
        if not ids:
            return None
        batches = self.spark.read.option("basePath", path).parquet(f"{path}/*")
        if after is not None:
            batches = batches.where(F.col("batch") > after)
        if upto is not None:
            batches = batches.where(F.col("batch") <= upto)
        return batches.drop("batch")

    def partials(self, name: str, upto: int | None = None) -> DataFrame:
        """The newest complete snapshot (at or below ``upto``) and the batch folders after it."""
        snap = self.snapshot_id(name)
        if snap is not None and upto is not None and snap > upto:
            snap = None
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(self.snapshot_path(name, snap)))
        batches = self._batches(name, snap, upto)
        if batches is not None:
            parts.append(batches)
        if not parts:
            none = self.spark.createDataFrame([], RAW_EVENT_SCHEMA)
            return self.builders[name](none.withColumns({"landed_day": F.col("event_date"), "landed_version": F.lit(0).cast("bigint")}))
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def current(self, name: str) -> DataFrame:
        """The partials of the newest finished version of every date."""
        newest = F.broadcast(  # one row per export date
            self.landing.newest().select(F.col("landed_day").alias("newest_day"), F.col("landed_version").alias("newest_version"))
        )
        same = F.col("landed_day").eqNullSafe(F.col("newest_day")) & (F.col("landed_version") == F.col("newest_version"))
        return self.partials(name).join(newest, same, "left_semi").drop(*LANDED)

    def compact(self, min_batches: int = 8) -> dict[str, int]:
        """Fold the partials of each kind into a new snapshot once at least
        ``min_batches`` batch folders lie beyond the newest snapshot.

        Returns the batch id each new snapshot covers. Earlier folders stay in
        place; reads simply stop opening them.
        """
        written = {}
        for name in self.builders:
            snap = self.snapshot_id(name)
            pending = [i for i in self.batch_ids(name) if snap is None or i > snap]
            if len(pending) < max(min_batches, 1):
                continue
            upto = max(pending)
            combined = COMBINERS[name](self.partials(name, upto))
            combined.write.mode("overwrite").parquet(self.snapshot_path(name, upto))
            written[name] = upto
        return written


def _ids(folders: list[str], prefix: str) -> list[int]:
    out = []
    for f in folders:
        if f.startswith(prefix) and f[len(prefix) :].isdigit():
            out.append(int(f[len(prefix) :]))
    return out


SESSION_BUILDERS: PartialBuilders = {"sessions": session_partials}
CUSTOMER_BUILDERS: PartialBuilders = {"sessions": session_partials, "users": user_partials}
FACT_BUILDERS: PartialBuilders = {
    "sessions": session_partials,
    "events": event_partials,
    "transactions": transaction_partials,
}
VISIT_BUILDERS: PartialBuilders = {"visits": visit_partials}


def current_visits(store: IncrementalStore) -> DataFrame:
    """One row per user and visit."""
    visits = join_visits(store.current("visits"), [])
    return visits.withColumnsRenamed({"start": "visit_start_ts", "end": "visit_end_ts"})


def current_sessions(store: IncrementalStore) -> DataFrame:
    return merge_sessions(store.current("sessions"))


def current_customer_totals(store: IncrementalStore) -> DataFrame:
    return merge_customer_totals(current_sessions(store), store.current("users"))


def current_fact(store: IncrementalStore) -> DataFrame:
    return merge_fact(current_sessions(store), store.current("events"), store.current("transactions"))
