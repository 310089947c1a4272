"""Regression-based attribution of daily conversions to channels.

The design has one row per observed fact date: that date's clicks per channel
(0 where a channel has none), a trend over observed dates and weekday
dummies, and total conversions as the outcome. A ridge regression with an
unpenalised intercept and the penalty chosen by leave-one-out error gives
each channel's marginal conversions per click; positive coefficients become
shares.

The fit works on a date-by-date matrix, which the calendar bounds, however many
channels there are: ridge coefficients are combinations of the observed dates,
so each channel's coefficient is the sum of its clicks times one weight per
date. The fact is aggregated to (date, channel) before anything else, and
channel names stay values (never column names, so dots and spaces are safe).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import regression

DEFAULT_ALPHAS = (0.1, 1.0, 10.0)


def date_trend(fact: DataFrame) -> DataFrame:
    """Observed dates numbered in order: ``trend`` from 0, ``date_num`` from 1.

    The window runs over distinct dates only, which the calendar bounds.
    """
    dates = fact.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    trend = (F.dense_rank().over(Window.orderBy("event_date")) - 1).cast("bigint")
    return dates.select("event_date", trend.alias("trend"), (trend + 1).alias("date_num"))


def time_controls(fact: DataFrame) -> DataFrame:
    """Per observed date: trend, weekday (Monday = 0) and dummies ``dow_1`` .. ``dow_6``."""
    trend = date_trend(fact)
    weekday = F.weekday("event_date")
    return trend.select(
        "event_date",
        "trend",
        weekday.alias("weekday"),
        *[(weekday == k).cast("int").alias(f"dow_{k}") for k in range(1, 7)],
    )


def exposure_matrix(clean: DataFrame) -> DataFrame:
    """Long date-by-channel clicks over every (observed date, channel) pair,
    plus the date's total conversions; gaps are 0."""
    dated = clean.where(F.col("event_date").isNotNull())
    clicks = dated.groupBy("event_date", "channel").agg(F.sum("clicks").alias("clicks"))
    conversions = dated.groupBy("event_date").agg(F.sum("conversions").alias("conversions"))
    channels = clean.select("channel").where(F.col("channel").isNotNull()).distinct()
    grid = channels.crossJoin(F.broadcast(conversions))  # one row per date; the result is this grid
    return grid.join(clicks, ["event_date", "channel"], "left").select(
        "event_date",
        "channel",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
    )


def daily_channel_clicks(clean: DataFrame) -> DataFrame:
    """(channel, cells) with one (trend, clicks) cell per date on which a channel has rows."""
    clicks = clean.groupBy("event_date", "channel").agg(F.sum("clicks").cast("double").alias("clicks"))
    numbered = clicks.where(F.col("channel").isNotNull()).join(F.broadcast(date_trend(clean)), "event_date", "left")  # one row per date
    cell = F.when(F.col("trend").isNotNull(), F.struct("trend", F.coalesce("clicks", F.lit(0.0)).alias("clicks")))
    return numbered.groupBy("channel").agg(F.collect_list(cell).alias("cells"))


RIDGE_CV_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("loo_mse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def _fits(clean: DataFrame, alphas: Sequence[float]):
    """Ridge fits per penalty, the best one's index, and each channel's daily clicks."""
    conversions = clean.groupBy("event_date").agg(F.coalesce(F.sum("conversions"), F.lit(0)).alias("y"))
    days = time_controls(clean).join(conversions, "event_date").orderBy("trend").collect()  # one row per date
    cells = daily_channel_clicks(clean)
    weekdays = sorted({d.weekday for d in days})[1:]
    controls = np.array([[d.trend, *[d.weekday == k for k in weekdays]] for d in days], float).reshape(len(days), -1)
    gram = regression.sparse_gram(cells, len(days)) + controls @ controls.T
    fits = regression.ridge_dual_loo(gram, np.array([float(d.y) for d in days]), alphas)
    best = min(range(len(fits)), key=lambda j: (fits[j].loo_mse, j))
    return fits, best, cells


def ridge_cv(clean: DataFrame, alphas: Sequence[float] = DEFAULT_ALPHAS) -> DataFrame:
    """Leave-one-out MSE per penalty; ``chosen`` marks the smallest (first on ties)."""
    fits, best, _ = _fits(clean, alphas)
    rows = [(f.alpha, f.loo_mse, j == best) for j, f in enumerate(fits)]
    return clean.sparkSession.createDataFrame(rows, RIDGE_CV_SCHEMA)


def channel_coefficients(clean: DataFrame, alphas: Sequence[float] = DEFAULT_ALPHAS) -> DataFrame:
    """Fitted slope of each channel's clicks at the chosen penalty."""
    fits, best, cells = _fits(clean, alphas)
    weights = F.lit(fits[best].coef.tolist())
    coef = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["clicks"] * F.get(weights, c["trend"].cast("int")))
    return cells.select("channel", coef.alias("coef"))


def attribution_shares(coefs: DataFrame) -> DataFrame:
    """``coef_pos`` = coef clipped at 0 (NULL gives 0); share of the positive total, or 0."""
    pos = F.greatest(F.col("coef"), F.lit(0.0))
    with_pos = coefs.select("channel", "coef", pos.alias("coef_pos")).checkpoint()
    total = with_pos.agg(F.sum("coef_pos")).first()[0] or 0.0
    share = F.col("coef_pos") / F.lit(total) if total > 0 else F.lit(0.0)
    return with_pos.select("channel", "coef", "coef_pos", share.alias("attribution_share"))


def regression_attribution(clean: DataFrame, alphas: Sequence[float] = DEFAULT_ALPHAS) -> DataFrame:
    """Channel coefficients and attribution shares at the chosen penalty."""
    return attribution_shares(channel_coefficients(clean, alphas))


def top_attribution(shares: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` channels by positive then raw coefficient, with a 1-based rank."""
    order = Window.orderBy(F.desc("coef_pos"), F.desc("coef"), F.asc("channel"))
    ranked = shares.select(F.row_number().over(order).alias("rank"), "channel", "coef", "coef_pos", "attribution_share")
    return ranked.where(F.col("rank") <= n).orderBy("rank")
