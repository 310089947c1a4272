"""Each customer's chance to buy soon, from a logistic regression on what is known of them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import is_finite

USER = "user_pseudo_id"
FEATURES = ["recency_days", "sessions_count", "total_events", "purchases_count", "total_revenue"]


def next_purchase_scores(history: DataFrame, raw: DataFrame, run_date: dt.date, horizon_days: int = 14) -> DataFrame:
    """Probability of a purchase within ``horizon_days`` after ``run_date``, per customer.

    ``history`` holds the customers as known on the run date and ``horizon_days`` before it (column
    ``as_of``). The model learns from the earlier state who bought since, and is applied
    to the later one. Features are standardised by the learning rows, and the penalty is half the sum
    of squared coefficients. If nobody bought, or everybody did, that is the answer for all.
    """
    start = run_date - dt.timedelta(days=horizon_days)
    known = history.where(F.col(USER).isNotNull()).select(USER, "as_of", *[F.when(is_finite(c), F.col(c).cast("double")).otherwise(0.0).alias(c) for c in FEATURES])
    micros = [int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for d in (start, run_date)]
    purchases = raw.where((F.col("event_name") == "purchase") & (F.col("event_timestamp") >= micros[0]) & (F.col("event_timestamp") < micros[1]))
    buyers = purchases.select(USER).distinct().withColumn("bought", F.lit(1.0))
    learning = known.where(F.col("as_of") == F.lit(start)).join(buyers, USER, "left").fillna(0.0, ["bought"]).checkpoint()
    current = known.where(F.col("as_of") == F.lit(run_date))

    summary = learning.agg(F.count(F.lit(1)).alias("n"), F.sum("bought").alias("bought"), *[f(c).alias(f"{c}_{f.__name__}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    if not summary.bought or summary.bought == summary.n:
        return current.select(USER, F.lit(1.0 if summary.bought else 0.0).alias("buy_probability"))
    scaled = {c: (F.col(c) - summary[f"{c}_avg"]) / summary[f"{c}_stddev_pop"] if summary[f"{c}_stddev_pop"] > 0 else F.lit(0.0) for c in FEATURES}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # MLlib averages the loss over the rows, so the penalty is divided likewise.
    model = LogisticRegression(labelCol="bought", regParam=1 / summary.n, standardization=False, tol=1e-12, maxIter=1000).fit(assembler.transform(learning.withColumns(scaled)))
    # Written out, since the model itself holds its session and can't always be sent to tasks.
    odds = sum((F.lit(float(weight)) * scaled[c] for c, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return current.select(USER, (1 / (1 + F.exp(-odds))).alias("buy_probability"))
