"""Analysis jobs: lift, attribution, segments and lifetime value.

Each takes ``(spark, source_dir)`` and options like the jobs in ``marketlens.plans.jobs``.
Inputs that several passes read (the cleaned fact, the customer table, the
standardised RFM features) are checkpointed once to the shared folder, which
cuts their lineage and lets a lost executor recover from files rather than
from the raw events.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import attribution, lift, ltv, regression, segments
from marketlens.plans.models import ExportModels, Launch
from marketlens.sources.reports import export_csv


def default_launch(p: ExportModels) -> Launch:
    """The launch given, or else the calendar's first (lowest id)."""
    if p.launch is not None:
        return p.launch
    r = p.launch_calendar.orderBy("launch_id").first()
    if r is None:
        raise ValueError("the launch calendar is empty")
    return Launch(r.launch_id, r.treated_field, r.treated_value, r.launch_date, r.outcome, r.period)


def _clean(p: ExportModels) -> DataFrame:
    return p.clean.checkpoint()


# --- lift ----------------------------------------------------------------------


def label_treatment(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    return lift.label_treatment(p.clean, d.field, d.value, d.launch_date)


def _panel(p: ExportModels, clean: DataFrame, d: Launch) -> DataFrame:
    return lift.did_panel(clean, d.field, d.value, d.launch_date, d.outcome, d.period)


def did_panel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The default launch's panel, also exported as did_daily_conversions."""
    p = ExportModels(spark, source_dir, **options)
    panel = _panel(p, p.clean, default_launch(p)).checkpoint().orderBy("date", "treated")
    export_csv(panel, p.path("reports", "did_daily_conversions"), single_file=True)
    return panel


def did_trends(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    return lift.did_trends(_panel(p, p.clean, d), d.outcome)


def did_prepost(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    return lift.did_prepost(lift.did_trends(_panel(p, p.clean, d), d.outcome), d.launch_date)


def did_regression(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    return lift.did_regression(_panel(p, _clean(p), d), d.outcome)


def ols_hc1(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """OLS with HC1 errors on the default panel: conversions on treated, post, date_num."""
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    panel = _panel(p, _clean(p), d)
    des = regression.design(panel, ["treated", "post", "date_num"], d.outcome)
    return regression.ols_hc1(des, ["const", "treated", "post", "date_num"])


def did_lift_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Lift regression with its panel, exported as did_results and did_daily_conversions."""
    p = ExportModels(spark, source_dir, **options)
    d = default_launch(p)
    panel = _panel(p, _clean(p), d).checkpoint()
    export_csv(panel.orderBy("date", "treated"), p.path("reports", "did_daily_conversions"), single_file=True)
    results = lift.did_regression(panel, d.outcome).select("variable", "coef", "p_value")
    export_csv(results, p.path("reports", "did_results"), single_file=True)
    return results


def did_launch_batch(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The lift regression for every planned launch; an unidentified one gives a NULL row."""
    p = ExportModels(spark, source_dir, **options)
    return lift.did_launch_batch(_clean(p), p.launch_calendar)


def launch_holdout_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How often a placebo date before a launch gives as large a lift; all placebo lifts are written too."""
    p = ExportModels(spark, source_dir, **options)
    clean, path = _clean(p), p.path("launch_placebos")
    lift.placebo_lifts(clean, p.launch_calendar).write.mode("overwrite").parquet(path)
    report = lift.launch_holdout(lift.did_launch_batch(clean, p.launch_calendar), spark.read.parquet(path)).checkpoint()
    export_csv(report, p.path("reports", "launch_holdout"), single_file=True)
    return report


def launch_pretrend_check(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Whether treated and control moved in parallel before every planned launch."""
    p = ExportModels(spark, source_dir, **options)
    return lift.launch_pretrends(_clean(p), p.launch_calendar)


# --- attribution ---------------------------------------------------------------


def date_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.date_trend(ExportModels(spark, source_dir, **options).fact())


def time_controls(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.time_controls(ExportModels(spark, source_dir, **options).fact())


def exposure_matrix(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.exposure_matrix(_clean(ExportModels(spark, source_dir, **options)))


def ridge_cv(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.ridge_cv(_clean(ExportModels(spark, source_dir, **options)))


def regression_attribution(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.regression_attribution(_clean(ExportModels(spark, source_dir, **options)))


def attribution_shares(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    coefs = attribution.channel_coefficients(_clean(ExportModels(spark, source_dir, **options)))
    return attribution.attribution_shares(coefs)


def top_attribution(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return attribution.top_attribution(regression_attribution(spark, source_dir, **options))


def attribution_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Channel attribution ordered by positive then raw coefficient, exported as a report."""
    p = ExportModels(spark, source_dir, **options)
    shares = attribution.regression_attribution(_clean(p)).orderBy(
        F.desc("coef_pos"), F.desc("coef"), F.asc("channel")
    )
    export_csv(shares, p.path("reports", "regression_attribution_channels"), single_file=True)
    return shares


# --- segments ------------------------------------------------------------------


def _scaled(p: ExportModels) -> DataFrame:
    # The customer table feeds several passes (median, moments, features);
    # read it once from the raw events and keep it as a checkpoint.
    features = segments.rfm_features(p.customer_load().checkpoint(), keep=segments.ATTRIBUTES)
    return segments.rfm_standardize(features, keep=segments.RFM + segments.ATTRIBUTES).checkpoint()


def rfm_features(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.rfm_features(ExportModels(spark, source_dir, **options).customer_load().checkpoint())


def rfm_standardize(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.rfm_standardize(rfm_features(spark, source_dir, **options))


def clustered(p: ExportModels) -> DataFrame:
    """Users with raw and standardised RFM, attributes and a converged cluster id."""
    return segments.kmeans_clusters(_scaled(p))


def rfm_kmeans(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return clustered(ExportModels(spark, source_dir, **options)).select("user_id", *segments.Z, "cluster")


def _assignments(p: ExportModels) -> DataFrame:
    c = clustered(p)
    return segments.rfm_assignments(c, segments.segment_labels(c)).checkpoint()


def segment_labels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.segment_labels(clustered(ExportModels(spark, source_dir, **options)))


def _public(assignments: DataFrame) -> DataFrame:
    return assignments.select("user_id", *segments.RFM, "cluster", "segment_label")


def rfm_assignments(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _public(_assignments(ExportModels(spark, source_dir, **options)))


def cluster_sizes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.cluster_sizes(_assignments(ExportModels(spark, source_dir, **options)))


def cluster_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.cluster_profile(_assignments(ExportModels(spark, source_dir, **options)))


def segment_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.segment_summary(_assignments(ExportModels(spark, source_dir, **options)))


def rfm_enriched(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return segments.rfm_enriched(_assignments(ExportModels(spark, source_dir, **options)))


def write_segment_reports(p: ExportModels, assignments: DataFrame) -> dict[str, DataFrame]:
    reports = {
        "rfm_assignments": _public(assignments),
        "rfm_segment_summary": segments.segment_summary(assignments),
        "rfm_enriched": segments.rfm_enriched(assignments),
    }
    for name, df in reports.items():
        # Per-user reports are written by every task in parallel.
        export_csv(df, p.path("reports", name), single_file=name == "rfm_segment_summary")
    return reports


def rfm_segmentation_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Customers to segments, exported as three reports; returns the assignments."""
    p = ExportModels(spark, source_dir, **options)
    return write_segment_reports(p, _assignments(p))["rfm_assignments"]


def kmeans_k_sweep(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Within-cluster error, silhouette and smallest cluster for k = 2 .. 8."""
    return segments.kmeans_k_sweep(_scaled(ExportModels(spark, source_dir, **options)))


# --- lifetime value --------------------------------------------------------------


def _ltv(p: ExportModels) -> DataFrame:
    return ltv.ltv_features(p.customer_load().checkpoint())


def ltv_features(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _ltv(ExportModels(spark, source_dir, **options))


def drop_nonfinite(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return ltv.drop_nonfinite(_ltv(ExportModels(spark, source_dir, **options)))


def ltv_regression(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return ltv.ltv_regression(_ltv(ExportModels(spark, source_dir, **options)))


def ltv_model_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The LTV coefficients exported as ltv_model_coefficients."""
    p = ExportModels(spark, source_dir, **options)
    coefs = ltv.ltv_regression(_ltv(p)).select("variable", "coef", "p_value")
    export_csv(coefs, p.path("reports", "ltv_model_coefficients"), single_file=True)
    return coefs
