"""Jobs on orders, customers' first weeks and advertising costs.

Each takes ``(spark, source_dir)`` and options like the jobs in ``marketlens.plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import attribution, campaigns, customers, ltv, orders, paths, products, scoring, spend, staging
from marketlens.plans.models import ExportModels
from marketlens.sources.reports import export_csv


def _reported(p: ExportModels, df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and written as the CSV report ``name``."""
    df = df.checkpoint()
    export_csv(df, p.path("reports", name))
    return df


def order_ledger_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write one row per order; purchase events without a usable id are set aside."""
    p = ExportModels(spark, source_dir, **options)
    purchases = orders.purchase_events(p.raw)
    purchases.where("not usable").drop("usable").write.mode("overwrite").parquet(p.path("quarantine", "purchases_without_id"))
    orders.order_ledger(purchases).drop("items", "item_ids").write.mode("overwrite").parquet(p.path("order_ledger"))
    return spark.read.parquet(p.path("order_ledger"))


def basket_affinity_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Products bought together more often than chance."""
    p = ExportModels(spark, source_dir, **options)
    ledger = orders.order_ledger(orders.purchase_events(p.raw)).checkpoint()
    return _reported(p, orders.basket_affinity(ledger), "basket_affinity")


def purchase_funnel_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Where users drop out between viewing a product and buying, per device."""
    p = ExportModels(spark, source_dir, **options)
    return _reported(p, orders.purchase_funnel(p.raw), "purchase_funnel")


def cohort_retention_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How many new customers of each week return, and what they spend."""
    p = ExportModels(spark, source_dir, **options)
    return _reported(p, orders.cohort_retention(p.models["stg_sessions"].checkpoint(), p.models["stg_purchases"]), "cohort_retention")


def early_ltv_features_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """First-week behaviour and later revenue of customers observed for eight weeks."""
    p = ExportModels(spark, source_dir, **options)
    return orders.early_value(p.models["stg_events"], p.models["stg_sessions"].checkpoint(), p.models["stg_purchases"])


def ltv_forecast_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Which first-week behaviour tells the revenue of the weeks after it."""
    p = ExportModels(spark, source_dir, **options)
    early = early_ltv_features_build(spark, source_dir, **options).checkpoint()
    return _reported(p, ltv.ltv_forecast(early), "ltv_forecast_coefficients")


def multi_touch_attribution_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Orders and revenue credited to the channels that customers touched before buying."""
    p = ExportModels(spark, source_dir, **options)
    ledger = orders.order_ledger(orders.purchase_events(p.raw))
    return _reported(p, orders.multi_touch_attribution(ledger, p.models["stg_traffic_touches"]), "multi_touch_attribution")


def repeat_purchase_survival(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How long customers take to order again, those who haven't yet included."""
    p = ExportModels(spark, source_dir, **options)
    return paths.repeat_purchase_survival(orders.order_ledger(orders.purchase_events(p.raw)), p.raw)


def page_path_patterns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Page sequences that many sessions go through before they buy."""
    return paths.page_patterns(paths.pages_before_buying(ExportModels(spark, source_dir, **options).raw))


def channel_removal_effect(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Which share of orders would be lost without each channel."""
    p = ExportModels(spark, source_dir, **options)
    ledger = orders.order_ledger(orders.purchase_events(p.raw))
    return _reported(p, paths.removal_effects(paths.channel_steps(ledger, p.models["stg_traffic_touches"])), "channel_removal_effect")


def product_performance_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How many people view, take and buy each product, and what it earns."""
    p = ExportModels(spark, source_dir, **options)
    return _reported(p, products.product_performance(p.raw, orders.order_ledger(orders.purchase_events(p.raw))), "product_performance")


def product_recommendation_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write five products for every customer that people with similar interests care for."""
    p = ExportModels(spark, source_dir, **options)
    products.recommend_products(p.raw).write.mode("overwrite").parquet(p.path("recommendations"))
    return spark.read.parquet(p.path("recommendations"))


def next_purchase_scoring_run(spark: SparkSession, source_dir: str, horizon_days: int = 14, **options) -> DataFrame:
    """Write every customer's chance to buy in the next ``horizon_days``, a whole number of weeks."""
    p = ExportModels(spark, source_dir, **options)
    run_date = p.as_of or dt.datetime.now(dt.timezone.utc).date()
    history = customers.customer_history(staging.session_events(p.raw), p.models["stg_purchases"], run_date, horizon_days // 7 + 1)
    scoring.next_purchase_scores(history, p.raw, run_date, horizon_days).write.mode("overwrite").parquet(p.path("purchase_scores"))
    return spark.read.parquet(p.path("purchase_scores"))


def customer_history_build(spark: SparkSession, source_dir: str, weeks: int = 12, **options) -> DataFrame:
    """Write the weekly history of the customer dimension; a rerun replaces it."""
    p = ExportModels(spark, source_dir, **options)
    history = customers.customer_history(staging.session_events(p.raw), p.models["stg_purchases"], p.as_of, weeks)
    history.write.mode("overwrite").parquet(p.path("customer_history"))
    return spark.read.parquet(p.path("customer_history"))


def _costs(p: ExportModels) -> DataFrame:
    return p.spark.read.parquet(f"{p.source_dir}/ad_costs.parquet")


def campaign_roi_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Spend, cost per click and return on ad spend per campaign."""
    p = ExportModels(spark, source_dir, **options)
    return _reported(p, spend.campaign_roi(_costs(p), campaigns.campaign_baseline(p.clean)), "campaign_roi")


def budget_allocation_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """What one extra conversion costs in each paid channel."""
    p = ExportModels(spark, source_dir, **options)
    return _reported(p, spend.budget_allocation(_costs(p), attribution.regression_attribution(p.clean.checkpoint())), "budget_allocation")


def channel_scorecard_run(
    spark: SparkSession, source_dir: str, start: dt.date | None = None, end: dt.date | None = None, **options
) -> DataFrame:
    """Raw and incremental share of conversions per channel, from ``start`` to ``end`` (inclusive)."""
    clean = ExportModels(spark, source_dir, **options).clean
    if start is not None:
        clean = clean.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        clean = clean.where(F.col("event_date") <= F.lit(end))
    clean = clean.checkpoint()
    return spend.channel_scorecard(clean, attribution.regression_attribution(clean))
