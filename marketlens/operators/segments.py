"""Recency, frequency and monetary (RFM) segmentation with k-means.

Every per-user step runs on the executors: medians, means and deviations are
aggregates whose few numbers reach the driver, k-means is MLlib's distributed
implementation, and the k cluster names are the only table broadcast back.
Cluster ids carry no meaning; clusters are named by rank of their mean
monetary value, then frequency (both descending), then recency (ascending).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_finite
from marketlens.operators.quantiles import exact_quantiles

RFM = ["Recency", "Frequency", "Monetary"]
Z = ["R_z", "F_z", "M_z"]
ATTRIBUTES = ["device_category", "country", "platform"]

# Segment names by rank (rank 1 spends most), then "Segment 5" and so on.
SEGMENT_NAMES = [
    "Loyal High-Value",
    "Growing/Promising",
    "Occasional Buyers",
    "Churn Risk / Low-Value",
]


def _finite_or_zero(c) -> F.Column:
    x = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def rfm_features(customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(user_id, Recency, Frequency, Monetary)`` per loaded customer.

    Missing recency takes the exact median of known recencies; if no user has
    one, recency is measured from the latest last-seen date and gaps take that
    column's span. Frequency is the purchase count and Monetary the revenue;
    anything still missing or infinite becomes 0. ``keep`` carries extra
    columns through (used to enrich assignments without another join).
    """
    extra = list(keep or [])
    median = exact_quantiles(customers, ["recency_days"], [0.5]).get(("recency_days",))
    if median is not None:
        recency = F.coalesce(F.col("recency_days").cast("double"), F.lit(median[0]))
    else:
        latest = customers.agg(F.max("last_seen_date")).first()[0]
        raw = F.datediff(F.lit(latest), F.col("last_seen_date")).cast("double") if latest else F.lit(None).cast("double")
        span_row = customers.agg(F.min(raw).alias("lo"), F.max(raw).alias("hi")).first()
        span = (span_row["hi"] - span_row["lo"]) if span_row["hi"] is not None else None
        recency = F.coalesce(raw, F.lit(span).cast("double"))
    return customers.select(
        "user_id",
        _finite_or_zero(recency).alias("Recency"),
        _finite_or_zero("purchases_count").alias("Frequency"),
        _finite_or_zero("total_revenue").alias("Monetary"),
        *extra,
    )


def rfm_standardize(rfm: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """z-scores with the population deviation; a constant column scores 0."""
    stats = rfm.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(RFM)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(RFM)],
    ).first()
    cols = []
    for i, (c, z) in enumerate(zip(RFM, Z)):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if sd is None or sd == 0 or mean is None:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(z))
    return rfm.select("user_id", *cols, *(keep or []))


def _nearest(centres: list[list[float]]) -> F.Column:
    """Number of the nearest of ``centres`` to a user's z-scores; the first on ties."""
    distances = F.array(*[sum((F.col(z) - F.lit(c[j])) ** 2 for j, z in enumerate(Z)) for c in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans_clusters(
    scaled: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300, tolerance: float = 1e-9
) -> DataFrame:
    """Adds ``cluster`` (int) by Euclidean k-means on ``R_z, F_z, M_z``.

    MLlib fits the centres (k-means|| start). Lloyd rounds then go on, on the k
    centres only, until each centre is the mean of its users; users are assigned
    once, at the end. ``scaled`` should be a materialised table, since it is read
    once per round. Raises an error if ``max_iter`` rounds do not suffice.
    """
    assembler = VectorAssembler(inputCols=Z, outputCol="_features")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features").fit(assembler.transform(scaled))
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    for _ in range(max_iter):
        means = scaled.groupBy(_nearest(centres).alias("cluster")).agg(*[F.avg(z).alias(z) for z in Z]).collect()
        moved = list(centres)
        for r in means:
            moved[r["cluster"]] = [r[z] for z in Z]
        shift = max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new))
        centres = moved
        if shift <= tolerance:
            return scaled.withColumn("cluster", _nearest(centres))
    raise RuntimeError(f"k-means did not converge within {max_iter} rounds")


def segment_labels(assigned: DataFrame) -> DataFrame:
    """Name clusters by rank of mean Monetary, Frequency (desc) and Recency (asc)."""
    means = assigned.groupBy("cluster").agg(
        F.avg("Recency").alias("R_mean"),
        F.avg("Frequency").alias("F_mean"),
        F.avg("Monetary").alias("M_mean"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("M_mean"), F.desc("F_mean"), F.asc("R_mean"), F.asc("cluster"))
    )
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    ranked = means.withColumn("_rank", rank)
    label = F.coalesce(
        F.get(names, F.col("_rank") - 1), F.concat(F.lit("Segment "), F.col("_rank").cast("string"))
    )
    return ranked.select("cluster", label.alias("segment_label"), "R_mean", "F_mean", "M_mean")


def rfm_assignments(assigned: DataFrame, labels: DataFrame) -> DataFrame:
    """Each user's R, F, M, cluster and segment name (the k labels are broadcast)."""
    small = F.broadcast(labels.select("cluster", "segment_label"))
    return assigned.join(small, "cluster", "left").select(
        "user_id", *RFM, "cluster", "segment_label", *[c for c in ATTRIBUTES if c in assigned.columns]
    )


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).orderBy("cluster")


PROFILE_FIELDS = [
    f"{c}_{s}" for c in RFM for s in ("mean", "median", "std")
]


def cluster_profile(assignments: DataFrame) -> DataFrame:
    """Mean, exact median and sample deviation of R, F and M per cluster."""
    base = assignments.groupBy("cluster").agg(
        *[F.avg(c).alias(f"{c}_mean") for c in RFM],
        *[F.stddev_samp(c).alias(f"{c}_std") for c in RFM],
    )
    medians = exact_quantiles(assignments, RFM, [0.5], ["cluster"])
    rows = [(cl, col, vals[0]) for (cl, col), vals in medians.items()]
    med = assignments.sparkSession.createDataFrame(rows, "cluster int, column string, median double")
    wide = med.groupBy("cluster").pivot("column", RFM).agg(F.first("median"))
    joined = base.join(F.broadcast(wide), "cluster", "left")
    return joined.select(
        "cluster",
        *[
            F.col(f"{c}_{s}") if s != "median" else F.col(c).alias(f"{c}_median")
            for c in RFM
            for s in ("mean", "median", "std")
        ],
    ).orderBy("cluster")


def segment_summary(assignments: DataFrame) -> DataFrame:
    """Size, mean R/F/M and total M per segment; largest revenue first."""
    return (
        assignments.groupBy("cluster", "segment_label")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.avg("Recency").alias("Recency_mean"),
            F.avg("Frequency").alias("Frequency_mean"),
            F.avg("Monetary").alias("Monetary_mean"),
            F.sum("Monetary").alias("Monetary_sum"),
        )
        .orderBy(F.desc("Monetary_sum"), F.desc("Monetary_mean"))
    )


def rfm_enriched(assignments: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Assignments with device category, country and platform.

    When the attributes were carried through the model chain no join is needed;
    otherwise they are left-joined from ``customers`` on ``user_id``.
    """
    cols = ["user_id", *RFM, "cluster", "segment_label"]
    if all(c in assignments.columns for c in ATTRIBUTES):
        return assignments.select(*cols, *ATTRIBUTES)
    attrs = customers.select("user_id", *ATTRIBUTES)
    return assignments.select(*cols).join(attrs, "user_id", "left")


SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("within_cluster_sse", T.DoubleType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("smallest_cluster", T.LongType()),
    ]
)


def kmeans_k_sweep(scaled: DataFrame, ks=range(2, 9), seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Within-cluster squared error, silhouette and smallest cluster size per k."""
    assembled = VectorAssembler(inputCols=Z, outputCol="features").transform(scaled)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction")
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(assembled)
        summary = model.summary
        predictions = model.transform(assembled)
        rows.append(
            (
                int(k),
                float(summary.trainingCost),
                float(evaluator.evaluate(predictions)),
                int(min(summary.clusterSizes)),
            )
        )
    return scaled.sparkSession.createDataFrame(rows, SWEEP_SCHEMA)
