"""Data-quality checks, daily totals, profiles and raw-export audits.

Row-returning checks return every violating row (no display limit); the
one-row checks return counts. None of them fails a job: they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import money_sum
from marketlens.functions.params import export_date
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.schemas import FACT_COLUMNS

TOTALS = ["impressions", "clicks", "sessions", "conversions", "revenue"]


def fact_daily_totals(fact: DataFrame) -> DataFrame:
    """Impressions, clicks, sessions, conversions and revenue summed per fact date."""
    return fact.groupBy("event_date").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        money_sum("revenue").alias("revenue"),
    )


def staging_daily_totals(
    events: DataFrame, sessions: DataFrame, lines: DataFrame
) -> DataFrame:
    """The same five totals recomputed from staging without labels, zero-filled.

    Built as one union and one aggregation over three pre-aggregated inputs.
    """
    ev = events.groupBy("event_date").agg(
        F.count_if(F.col("event_name") == "page_view").alias("impressions"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
    )
    sess = sessions.groupBy(F.to_date("session_start_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    tx = lines.groupBy("event_date").agg(
        F.count_distinct("transaction_id").alias("conversions"),
        money_sum("line_revenue").alias("revenue"),
    )
    parts = []
    for df, present in ((ev, ["impressions", "clicks"]), (sess, ["sessions"]), (tx, ["conversions", "revenue"])):
        parts.append(
            df.select(
                "event_date",
                *[
                    (F.col(m) if m in present else F.lit(None)).cast(
                        "double" if m == "revenue" else "bigint"
                    ).alias(m)
                    for m in TOTALS
                ],
            )
        )
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return unioned.groupBy("event_date").agg(
        *[
            F.coalesce(F.sum(m), F.lit(0.0 if m == "revenue" else 0)).alias(m)
            for m in TOTALS
        ]
    )


def check_reconciliation(fact_totals: DataFrame, staging_totals: DataFrame) -> DataFrame:
    """Check 1: dates where fact totals differ from staging totals (NULL as 0, revenue to cents)."""
    f = fact_totals.select(
        F.col("event_date").alias("_f_date"), *[F.col(m).alias(f"fact_{m}") for m in TOTALS]
    )
    t = staging_totals.select(
        F.col("event_date").alias("_t_date"), *[F.col(m).alias(f"stg_{m}") for m in TOTALS]
    )
    joined = f.join(t, F.col("_f_date").eqNullSafe(F.col("_t_date")), "full").select(
        F.coalesce("_f_date", "_t_date").alias("event_date"),
        *[c for m in TOTALS for c in (F.col(f"fact_{m}"), F.col(f"stg_{m}"))],
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    same = (
        (z("fact_impressions") == z("stg_impressions"))
        & (z("fact_clicks") == z("stg_clicks"))
        & (z("fact_sessions") == z("stg_sessions"))
        & (z("fact_conversions") == z("stg_conversions"))
        & (
            F.round(F.coalesce(F.col("fact_revenue"), F.lit(0.0)).cast("decimal(38,6)"), 2)
            == F.round(F.coalesce(F.col("stg_revenue"), F.lit(0.0)).cast("decimal(38,6)"), 2)
        )
    )
    return joined.where(~same).orderBy(F.asc_nulls_first("event_date"))


def check_kpi_bounds(fact: DataFrame) -> DataFrame:
    """Check 2: CTR or CVR outside [0, 1], or conversions without a positive AOV."""
    ctr, cvr, aov = F.col("ctr"), F.col("cvr"), F.col("aov")
    bad = (
        (ctr < 0)
        | (ctr > 1)
        | (cvr < 0)
        | (cvr > 1)
        | ((F.col("conversions") > 0) & (aov.isNull() | (aov <= 0)))
    )
    return fact.where(F.coalesce(bad, F.lit(False)))


def check_negative_metrics(fact: DataFrame) -> DataFrame:
    """Check 3: any negative impressions, clicks, sessions, conversions or revenue."""
    neg = F.lit(False)
    for m in TOTALS:
        neg = neg | F.coalesce(F.col(m) < 0, F.lit(False))
    return fact.where(neg)


def check_multiday_transactions(lines: DataFrame) -> DataFrame:
    """Check 4: transaction ids on more than one purchase date, most dates first.

    All NULL ids form one group, as in SQL grouping.
    """
    return (
        lines.groupBy("transaction_id")
        .agg(F.count_distinct("event_date").alias("distinct_dates"))
        .where(F.col("distinct_dates") > 1)
        .orderBy(F.desc("distinct_dates"), F.asc_nulls_last("transaction_id"))
    )


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def check_channel_labels(fact: DataFrame) -> DataFrame:
    """Check 5: fact rows and rows with a NULL or blank source, medium or campaign."""
    return fact.agg(
        F.count(F.lit(1)).alias("rows_in_fact"),
        F.count_if(_blank("source")).alias("null_source"),
        F.count_if(_blank("medium")).alias("null_medium"),
        F.count_if(_blank("campaign")).alias("null_campaign"),
    )


def check_conversions_vs_sessions(fact: DataFrame) -> DataFrame:
    """Check 6: rows with more conversions than sessions, newest first."""
    return fact.where(F.col("conversions") > F.col("sessions")).orderBy(
        F.desc_nulls_last("event_date")
    )


def check_fact_completeness(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Check 7: export dates of staged events that no fact row carries, newest first."""
    event_days = events.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    fact_days = fact.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    return event_days.join(fact_days, "event_date", "left_anti").orderBy(F.desc("event_date"))


def check_customer_nulls(customers: DataFrame) -> DataFrame:
    """Check 8: customers and those with a NULL device category, country or platform."""
    return customers.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("device_category").isNull()).alias("null_device"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("platform").isNull()).alias("null_platform"),
    )


def check_rfm_sanity(customers: DataFrame) -> DataFrame:
    """Check 9: customers with negative recency, purchases or revenue."""
    return customers.agg(
        F.count_if(F.col("recency_days") < 0).alias("negative_recency"),
        F.count_if(F.col("purchases_count") < 0).alias("negative_purchases"),
        F.count_if(F.col("total_revenue") < 0).alias("negative_revenue"),
    )


def check_touch_readiness(touches: DataFrame) -> DataFrame:
    """Check 10: traffic touches and touches whose three labels are all NULL."""
    return touches.agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(
            F.col("source").isNull() & F.col("medium").isNull() & F.col("campaign").isNull()
        ).alias("empty_labels"),
    )


# --- profiles -----------------------------------------------------------------

_NUMERIC = ("bigint", "int", "double", "float", "smallint", "tinyint")


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in _NUMERIC]


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("non_null", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, non-NULL count and, for numbers, exact summary statistics.

    One aggregation gives counts, means, deviations and extremes; quartiles
    come from the exact quantile routine. The result has one row per column.
    """
    numeric = _numeric_columns(df)
    exprs = [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    for i, c in enumerate(numeric):
        x = F.col(f"`{c}`").cast("double")
        exprs += [
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"std_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    stats = df.agg(*exprs).first()
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75]) if numeric else {}
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    rows = []
    for i, c in enumerate(df.columns):
        nn = stats[f"nn_{i}"]
        if c in numeric:
            j = numeric.index(c)
            q = quartiles.get((c,), [None, None, None])
            rows.append(
                (
                    c,
                    types[c],
                    nn,
                    nn,
                    stats[f"mean_{j}"],
                    stats[f"std_{j}"],
                    stats[f"min_{j}"],
                    q[0],
                    q[1],
                    q[2],
                    stats[f"max_{j}"],
                )
            )
        else:
            rows.append((c, types[c], nn, None, None, None, None, None, None, None, None))
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


def profile_date_range(fact: DataFrame) -> DataFrame:
    """Earliest and latest fact date."""
    return fact.agg(F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date"))


def profile_nulls(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` columns with the highest missing share (NaN counts as missing)."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    exprs = []
    for c in df.columns:
        x = F.col(f"`{c}`")
        missing = x.isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(x)
        exprs.append(F.avg(missing.cast("double")).alias(c))
    wide = df.agg(*exprs)
    stacked = wide.unpivot([], list(df.columns), "column", "null_fraction")
    return stacked.orderBy(F.desc("null_fraction"), F.asc("column")).limit(n)


def approx_profile_quartiles(df: DataFrame) -> DataFrame:
    """Exact count, min and max and approximate quartiles (rank error 1e-4) per numeric column."""
    numeric = _numeric_columns(df)
    exprs = []
    for i, c in enumerate(numeric):
        x = F.col(f"`{c}`").cast("double")
        exprs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000).alias(f"q{i}"),
        ]
    wide = df.agg(*exprs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("count"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("p25"),
                F.col(f"q{i}")[1].alias("p50"),
                F.col(f"q{i}")[2].alias("p75"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(numeric)
        ]
    )
    return wide.select(F.inline(rows))


# --- raw audits ---------------------------------------------------------------


def raw_duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and export-date text: rows, distinct rows (all columns, nested
    included, NULL equal to NULL) and the repeats between them.

    Rows are compared by a 256-bit digest of their JSON form, which leaves NULLs out
    and keeps empty text, so only dates and digests cross the shuffle.
    """
    parts = []
    for name, df in tables.items():
        digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))
        copies = df.groupBy("event_date", digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.groupBy("event_date").agg(
                F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(name).alias("table_name"), "event_date", "rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def late_event_audit(raw: DataFrame) -> DataFrame:
    """Rows per lag in days between the export date and the event's own UTC date.

    Rows whose export-date text does not parse are counted under a NULL lag.
    """
    lag = F.datediff(
        export_date("event_date"), F.to_date(F.timestamp_micros("event_timestamp"))
    ).cast("int")
    return raw.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def fact_columns(df: DataFrame) -> DataFrame:
    """Only the sixteen fact columns, in order."""
    return df.select(*FACT_COLUMNS)


# --- label and currency audits --------------------------------------------------------

def label_variant_audit(events: DataFrame) -> DataFrame:
    """Labels whose stored text differs only by case, surrounding spaces or accents.

    One row per label field and stored variant that has others: event rows and
    distinct users of that variant, and how many variants there are. Texts are
    compared by a Unicode collation that ignores case and accents; ``label_key``
    is the smallest lower-case variant. The window runs over aggregated variants only.
    """
    from pyspark.sql import Window

    parts = []
    for field in ("source", "medium", "campaign"):
        parts.append(
            events.where(F.col(field).isNotNull()).select(
                F.lit(field).alias("field"),
                F.col(field).alias("variant"),
                "user_pseudo_id",
            )
        )
    labels = parts[0].unionByName(parts[1]).unionByName(parts[2])
    variants = labels.groupBy("field", "variant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )
    per_key = Window.partitionBy("field", F.collate(F.trim("variant"), "UNICODE_CI_AI"))
    return (
        variants.select(
            "field", F.min(F.lower(F.trim("variant"))).over(per_key).alias("label_key"), "variant", "rows", "users",
            F.count(F.lit(1)).over(per_key).alias("variants"),
        )
        .where(F.col("variants") > 1)
        .orderBy("field", "label_key", F.desc("rows"), "variant")
    )


def purchase_currency_audit(lines: DataFrame) -> DataFrame:
    """Purchase lines per currency text as stored (NULL is its own group): lines,
    distinct transactions, line revenue, and lines with a missing or negative price."""
    return lines.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.coalesce(money_sum("line_revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("price").isNull()).alias("null_price_lines"),
        F.count_if(F.col("price") < 0).alias("negative_price_lines"),
    )
