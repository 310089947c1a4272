"""Whole jobs: model build, check suite, analysis run, intraday merge and nightly refresh.

These compose the operators into the scheduled runs a data team operates.
Every write replaces rather than appends, so a rerun (also after a stop
midway) converges to the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import approx, attribution, campaigns, customers, lift, ltv, quality, segments
from marketlens.plans import analysis
from marketlens.plans.models import ExportModels
from marketlens.session import remove_run_scoped_dir, run_scoped_dir
from marketlens.sources import fact_store, intraday
from marketlens.sources.reports import export_csv
from marketlens.sources.schemas import CUSTOMER_SCHEMA
from marketlens.streaming import incremental

COUNT_SCHEMA = T.StructType([T.StructField("object", T.StringType()), T.StructField("rows", T.LongType())])


def fact_path(p: ExportModels) -> str:
    return p.path("fact_campaign_performance")


def materialised_models(p: ExportModels, folder: str = "staging") -> dict[str, DataFrame]:
    """Staging models with sessions and purchase lines written once to the shared folder.

    The session rollup shuffles every event; the fact, the customer activity
    and the check totals all read it, so one written copy replaces three
    recomputations. Purchase lines are few and read four times. Events stay a
    projection of the raw scan, since copying them would cost more than it saves.
    """
    spark = p.spark
    models = dict(p.models)
    for name in ("stg_sessions", "stg_purchases"):
        path = p.path(folder, name)
        models[name].write.mode("overwrite").parquet(path)
        models[name] = spark.read.parquet(path)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def build_models(p: ExportModels) -> dict[str, DataFrame]:
    """Register the staging views, replace the fact table, register the customer view."""
    models = materialised_models(p)
    fact_store.write_fact(campaigns.build_fact(models), fact_path(p))
    dim = customers.build_customers(models, p.as_of)
    dim.createOrReplaceTempView("dim_customers")
    return {**models, "dim_customers": dim}


def model_build_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Raw events to the staging views, the written fact and the customer view, with row counts."""
    p = ExportModels(spark, source_dir, **options)
    models = build_models(p)
    fact = fact_store.load_fact(spark, fact_path(p))
    counted = [
        ("stg_events", models["stg_events"]),
        ("stg_sessions", models["stg_sessions"]),
        ("stg_purchases", models["stg_purchases"]),
        ("stg_traffic_touches", models["stg_traffic_touches"]),
        ("fact_campaign_performance", fact),
        ("dim_customers", models["dim_customers"]),
    ]
    return spark.createDataFrame([(name, df.count()) for name, df in counted], COUNT_SCHEMA)


# --- check suite ---------------------------------------------------------------

ROW_CHECKS = [
    "check_reconciliation",
    "check_kpi_bounds",
    "check_negative_metrics",
    "check_multiday_transactions",
    "check_conversions_vs_sessions",
    "check_fact_completeness",
]


def _rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(name).alias("check"), F.lit("rows").alias("metric"), F.col("value").cast("bigint")
    )


def _counts(name: str, df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "metric", "value").select(
        F.lit(name).alias("check"), "metric", F.col("value").cast("bigint").alias("value")
    )


def check_suite(
    spark: SparkSession,
    models: dict[str, DataFrame],
    fact: DataFrame,
    dim: DataFrame,
    scratch: str,
) -> DataFrame:
    """All ten checks as ``(check, metric, value)`` counts, written under ``scratch``.

    The two daily-total helper tables are materialised in a folder created
    for this run and removed at the end; the results are written first, so
    the returned DataFrame reads files that outlive the helpers.
    """
    helpers = run_scoped_dir(spark, scratch, "helpers")
    fact_totals_path, stg_totals_path = f"{helpers}/fact_daily_check", f"{helpers}/stg_truth_daily_check"
    quality.fact_daily_totals(fact).write.mode("overwrite").parquet(fact_totals_path)
    quality.staging_daily_totals(
        models["stg_events"], models["stg_sessions"], models["stg_purchases"]
    ).write.mode("overwrite").parquet(stg_totals_path)
    fact_totals = spark.read.parquet(fact_totals_path)
    stg_totals = spark.read.parquet(stg_totals_path)
    parts = [
        _rows("check_reconciliation", quality.check_reconciliation(fact_totals, stg_totals)),
        _rows("check_kpi_bounds", quality.check_kpi_bounds(fact)),
        _rows("check_negative_metrics", quality.check_negative_metrics(fact)),
        _rows("check_multiday_transactions", quality.check_multiday_transactions(models["stg_purchases"])),
        _counts("check_channel_labels", quality.check_channel_labels(fact)),
        _rows("check_conversions_vs_sessions", quality.check_conversions_vs_sessions(fact)),
        _rows("check_fact_completeness", quality.check_fact_completeness(models["stg_events"], fact)),
        _counts("check_customer_nulls", quality.check_customer_nulls(dim)),
        _counts("check_rfm_sanity", quality.check_rfm_sanity(dim)),
        _counts("check_touch_readiness", quality.check_touch_readiness(models["stg_traffic_touches"])),
    ]
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    out = f"{scratch}/check_results"
    results.coalesce(1).write.mode("overwrite").parquet(out)
    remove_run_scoped_dir(spark, helpers)
    return spark.read.parquet(out)


def sanity_check_suite(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the models, then run every check and report its counts."""
    p = ExportModels(spark, source_dir, **options)
    models = build_models(p)
    fact = fact_store.load_fact(spark, fact_path(p))
    return check_suite(spark, models, fact, models["dim_customers"], p.path("checks"))


# --- analysis run ----------------------------------------------------------------

REPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def marketing_analysis_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """From the written fact and customer table to all nine reports; rows per report."""
    p = ExportModels(spark, source_dir, **options)
    models = build_models(p)
    fact = fact_store.load_fact(spark, fact_path(p))
    clean = campaigns.clean_fact(fact).checkpoint()
    dim_path = p.path("dim_customers")
    models["dim_customers"].write.mode("overwrite").parquet(dim_path)
    loaded = customers.customer_load(spark.read.schema(CUSTOMER_SCHEMA).parquet(dim_path))

    reports: dict[str, DataFrame] = {}
    reports["by_channel_baseline"] = campaigns.channel_baseline(clean).orderBy(F.desc("revenue"), "channel")
    reports["by_campaign_baseline"] = campaigns.campaign_baseline(clean).orderBy(
        F.desc("revenue"), "channel", "campaign"
    )
    reports["regression_attribution_channels"] = attribution.regression_attribution(clean).orderBy(
        F.desc("coef_pos"), F.desc("coef")
    )
    d = analysis.default_launch(p)
    panel = lift.did_panel(clean, d.field, d.value, d.launch_date, d.outcome, d.period).checkpoint()
    reports["did_daily_conversions"] = panel.orderBy("date", "treated")
    reports["did_results"] = lift.did_regression(panel, d.outcome).select("variable", "coef", "p_value")
    features = segments.rfm_features(loaded, keep=segments.ATTRIBUTES)
    scaled = segments.rfm_standardize(features, keep=segments.RFM + segments.ATTRIBUTES).checkpoint()
    clustered = segments.kmeans_clusters(scaled)
    assignments = segments.rfm_assignments(clustered, segments.segment_labels(clustered)).checkpoint()
    reports["rfm_assignments"] = assignments.select("user_id", *segments.RFM, "cluster", "segment_label")
    reports["rfm_segment_summary"] = segments.segment_summary(assignments)
    reports["rfm_enriched"] = segments.rfm_enriched(assignments)
    reports["ltv_model_coefficients"] = ltv.ltv_regression(ltv.ltv_features(loaded)).select(
        "variable", "coef", "p_value"
    )
    per_user = {"rfm_assignments", "rfm_enriched"}
    counts = []
    for name, df in reports.items():
        counts.append((name, export_csv(df, p.path("reports", name), single_file=name not in per_user)))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


# --- intraday merge and nightly refresh -------------------------------------------


def merged_path(p: ExportModels) -> str:
    return p.path("merged_events")


def intraday_merge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Fold intraday rows of dates without a daily export into the events; rows per date text."""
    p = ExportModels(spark, source_dir, **options)
    target = merged_path(p)
    intraday.write_merged(p.raw, p.intraday_raw, target)
    return intraday.merge_summary(intraday.read_merged(spark, target, with_origin=True))


def merged_models(p: ExportModels) -> ExportModels:
    """Models over the daily events and the intraday rows of dates without a daily export."""
    merged = intraday.merged_events(p.raw, p.intraday_raw).drop("origin")
    return ExportModels(p.spark, p.source_dir, events=merged, as_of=p.as_of)


def nightly_refresh(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merge the intraday export, refresh the affected fact dates, rebuild customers, rerun checks.

    The fact over all merged events is compared date by date with the written
    table, and only dates whose rows differ are replaced. This finds every
    effect of new, late, replaced and withdrawn events, also on the start dates
    of older sessions, and needs no record of earlier nights: a rerun after a
    stop replaces what is still different. Returns the fact table read back in full.
    """
    merged = merged_models(ExportModels(spark, source_dir, **options))
    models = materialised_models(merged, "staging_nightly")
    path = merged.path("fact_nightly")
    fact_store.refresh_changed_dates(campaigns.build_fact(models), path)
    dim_path = merged.path("dim_customers_nightly")
    customers.build_customers(models, merged.as_of).write.mode("overwrite").parquet(dim_path)
    dim_written = spark.read.schema(CUSTOMER_SCHEMA).parquet(dim_path)
    fact = fact_store.load_fact(spark, path)
    check_suite(spark, models, fact, dim_written, merged.path("checks_nightly"))
    return fact


# --- approximate dashboards ------------------------------------------------------


def approx_channel_reach(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return approx.approx_channel_reach(ExportModels(spark, source_dir, **options).models["stg_events"])


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return approx.approx_session_duration_quantiles(ExportModels(spark, source_dir, **options).models["stg_sessions"])


# --- streaming ------------------------------------------------------------------


def _stream(p: ExportModels, name: str, builders: incremental.PartialBuilders) -> incremental.IncrementalStore:
    """Land the export dates that changed as arriving files, process whatever is
    new, and compact the partials once enough batches have piled up."""
    landing = incremental.Landing(p.spark, p.path("landing"))
    landing.land_changes(intraday.merged_events(p.raw, p.intraday_raw))
    store = incremental.IncrementalStore(p.spark, p.path("stream", name), landing, builders)
    store.run()
    store.compact()
    return store


def stream_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sessions maintained by a stream over the merged events."""
    store = _stream(ExportModels(spark, source_dir, **options), "sessions", incremental.SESSION_BUILDERS)
    return incremental.current_sessions(store)


def stream_gap_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Visits that end after half an hour without an event, maintained by a stream, whatever session ids say."""
    store = _stream(ExportModels(spark, source_dir, **options), "gap_sessions", incremental.VISIT_BUILDERS)
    return incremental.current_visits(store)


def stream_customer_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per-user session, event, purchase and revenue totals maintained by a stream."""
    store = _stream(ExportModels(spark, source_dir, **options), "customer_totals", incremental.CUSTOMER_BUILDERS)
    return incremental.current_customer_totals(store)


def stream_campaign_fact(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The null-safe campaign fact maintained by a stream, late rows included."""
    store = _stream(ExportModels(spark, source_dir, **options), "campaign_fact", incremental.FACT_BUILDERS)
    return incremental.current_fact(store)
