"""Campaign lift by difference in differences on the cleaned daily fact.

Treated rows are those whose channel (or campaign) equals the treated value
without regard to case; control is the **sum** of all other rows. The panel
is aggregated per period (day, or the Monday-started week) and treated flag,
so it has at most two rows per period whatever the data volume, and the
regression ``outcome ~ treated + post + treated:post + date_num`` runs on it
with HC1 errors. The lift is the ``treated:post`` coefficient; reading it as a
causal effect needs the parallel-trends assumption.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import MONEY_DECIMAL, money_sum
from marketlens.operators import regression

DID_TERMS = ["Intercept", "treated", "post", "treated:post", "date_num"]


def _field_column(field: str) -> F.Column:
    if field not in ("channel", "campaign"):
        raise ValueError(f"treated field must be 'channel' or 'campaign', not {field!r}")
    return F.col(field)


def treated_flag(field: str, value: str) -> F.Column:
    return F.coalesce(
        (F.lower(_field_column(field)) == F.lit(value.lower())).cast("int"), F.lit(0)
    )


def label_treatment(
    clean: DataFrame, field: str, value: str, launch: dt.date
) -> DataFrame:
    """Cleaned fact rows with ``treated`` and ``post`` (on or after launch; NULL date is 0)."""
    return clean.select(
        "event_date",
        "channel",
        "campaign",
        "conversions",
        "revenue",
        treated_flag(field, value).alias("treated"),
        F.coalesce((F.col("event_date") >= F.lit(launch)).cast("int"), F.lit(0)).alias("post"),
    )


def did_panel(
    clean: DataFrame,
    field: str,
    value: str,
    launch: dt.date,
    outcome: str = "conversions",
    period: str = "day",
) -> DataFrame:
    """Outcome per observed (period, treated), with ``date_num`` and ``post``.

    ``date_num`` numbers the observed periods from 1, skipping calendar gaps;
    ``post`` compares the period start with the launch, so a week holding a
    midweek launch counts as before it.
    """
    if outcome not in ("conversions", "revenue"):
        raise ValueError(f"outcome must be 'conversions' or 'revenue', not {outcome!r}")
    if period not in ("day", "week"):
        raise ValueError(f"period must be 'day' or 'week', not {period!r}")
    dated = clean.where(F.col("event_date").isNotNull())
    start = F.col("event_date") if period == "day" else F.trunc("event_date", "week")
    total = F.sum(outcome) if outcome == "conversions" else money_sum(outcome)
    panel = dated.groupBy(start.alias("date"), treated_flag(field, value).alias("treated")).agg(
        total.alias(outcome)
    )
    # The panel has at most two rows per period, so one ordered window is small.
    return panel.select(
        "date",
        "treated",
        outcome,
        F.dense_rank().over(Window.orderBy("date")).cast("bigint").alias("date_num"),
        (F.col("date") >= F.lit(launch)).cast("int").alias("post"),
    )


def did_trends(panel: DataFrame, outcome: str = "conversions") -> DataFrame:
    """Control and treated series per period, 0 where a cell is missing."""
    y = F.col(outcome).cast("double")
    return panel.groupBy("date").agg(
        F.coalesce(F.sum(F.when(F.col("treated") == 0, y)), F.lit(0.0)).alias("Control"),
        F.coalesce(F.sum(F.when(F.col("treated") == 1, y)), F.lit(0.0)).alias("Treated"),
    )


def did_prepost(trends: DataFrame, launch: dt.date) -> DataFrame:
    """Mean of each series before and on-or-after the launch."""
    before = F.col("date") < F.lit(launch)
    long = trends.unpivot("date", ["Control", "Treated"], "group", "y")
    return long.groupBy("group").agg(
        F.avg(F.when(before, F.col("y"))).alias("Pre_Avg"),
        F.avg(F.when(~before, F.col("y"))).alias("Post_Avg"),
    )


def did_design(panel: DataFrame, outcome: str = "conversions") -> DataFrame:
    with_interaction = panel.withColumn("treated_post", F.col("treated") * F.col("post"))
    return regression.design(
        with_interaction, ["treated", "post", "treated_post", "date_num"], outcome
    )


def did_regression(panel: DataFrame, outcome: str = "conversions") -> DataFrame:
    """The lift regression on the observed panel cells, with HC1 inference."""
    return regression.ols_hc1(did_design(panel, outcome), DID_TERMS)


def did_regression_rows(panel: DataFrame, outcome: str = "conversions") -> list[tuple]:
    return regression.ols_hc1_rows(did_design(panel, outcome), DID_TERMS)


# --- every planned launch at once ------------------------------------------------

LAUNCH_COLUMNS = ["launch_id", "treated_field", "treated_value", "launch_date", "outcome", "period"]

BATCH_SCHEMA = T.StructType(
    [T.StructField("launch_id", T.LongType())] + list(regression.COEF_SCHEMA.fields)
)


def _period_sums(df: DataFrame, keys: list) -> DataFrame:
    """Rows and outcome sums (money as an exact decimal) with non-NULL counts."""
    money = F.col("revenue").try_cast(MONEY_DECIMAL)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("conversions").alias("conversions"),
        F.count("conversions").alias("conversions_n"),
        F.sum(money).alias("revenue"),
        F.count(money).alias("revenue_n"),
    )


def _resum(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("rows", "conversions", "conversions_n", "revenue", "revenue_n")]
    )


def launch_panels(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """The ``did_panel`` of every launch in ``calendar``, in one plan.

    Returns ``(launch_id, date, treated, y, date_num, post)``. A launch row
    whose field, outcome or period is not one ``did_panel`` accepts gets no
    panel rows.

    Every dated row is either treated or control for any launch, so the
    observed periods, their numbering and their totals do not depend on the
    launch and are aggregated once per period kind. The treated part comes
    from an equi-join of the fact, first summed per date and lower-cased label,
    with the calendar on (field, lower-cased value); the control part is the
    total minus the treated part, which is exact because conversions are
    integers and money is summed as a decimal. No fact row is repeated per
    launch, and a hot label costs one partially aggregated group, not a skewed
    join partition.
    """
    cal = calendar.select(*LAUNCH_COLUMNS).where(
        F.col("treated_field").isin("channel", "campaign")
        & F.col("outcome").isin("conversions", "revenue")
        & F.col("period").isin("day", "week")
    )
    dated = clean.where(F.col("event_date").isNotNull())

    daily = _period_sums(dated, ["event_date"])
    weekly = _resum(daily.withColumn("event_date", F.trunc("event_date", "week")), ["event_date"])
    totals = daily.withColumn("period", F.lit("day")).unionByName(
        weekly.withColumn("period", F.lit("week"))
    )
    # At most one row per period, so the ordered window per kind is small.
    totals = totals.select(
        "period",
        F.col("event_date").alias("date"),
        *[F.col(c).alias(f"total_{c}") for c in ("rows", "conversions", "conversions_n", "revenue", "revenue_n")],
        F.dense_rank().over(Window.partitionBy("period").orderBy("event_date")).cast("bigint").alias("date_num"),
    )

    labelled = _period_sums(
        dated.select(
            "event_date",
            "conversions",
            "revenue",
            F.explode(
                F.array(
                    F.struct(F.lit("channel").alias("field"), F.lower("channel").alias("label")),
                    F.struct(F.lit("campaign").alias("field"), F.lower("campaign").alias("label")),
                )
            ).alias("l"),
        ),
        ["event_date", "l.field", "l.label"],
    )
    keys = cal.select(
        "launch_id",
        F.col("treated_field").alias("field"),
        F.lower("treated_value").alias("label"),
        "period",
    )
    hits = labelled.join(keys, ["field", "label"])
    start = F.when(F.col("period") == "week", F.trunc("event_date", "week")).otherwise(F.col("event_date"))
    treated = _resum(hits.withColumn("date", start), ["launch_id", "date"])

    grid = cal.join(totals, "period").join(treated, ["launch_id", "date"], "left")
    revenue = F.col("outcome") == "revenue"

    def part(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    def value(conv: F.Column, conv_n: F.Column, rev: F.Column, rev_n: F.Column) -> F.Column:
        return F.when(revenue, F.when(rev_n > 0, rev.cast("double"))).otherwise(
            F.when(conv_n > 0, conv.cast("double"))
        )

    treated_cells = grid.where(part("rows") > 0).select(
        "launch_id",
        "date",
        F.lit(1).alias("treated"),
        value(F.col("conversions"), part("conversions_n"), F.col("revenue"), part("revenue_n")).alias("y"),
        "date_num",
        "launch_date",
    )
    control_cells = grid.where(F.col("total_rows") - part("rows") > 0).select(
        "launch_id",
        "date",
        F.lit(0).alias("treated"),
        value(
            F.col("total_conversions") - part("conversions"),
            F.col("total_conversions_n") - part("conversions_n"),
            F.col("total_revenue") - part("revenue"),
            F.col("total_revenue_n") - part("revenue_n"),
        ).alias("y"),
        "date_num",
        "launch_date",
    )
    return treated_cells.unionByName(control_cells).select(
        "launch_id",
        "date",
        "treated",
        "y",
        "date_num",
        (F.col("date") >= F.col("launch_date")).cast("int").alias("post"),
    )


def did_launch_batch(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """``did_regression`` for every launch in ``calendar``, fitted side by side.

    Each launch's panel has at most two rows per observed period, so one
    task fits it whole; launches spread over tasks. A launch whose design is
    unidentified (for example with no treated rows), or that has no panel at
    all, gives one row with NULL ``variable`` and numbers.
    """
    fit = regression.hc1_fitter(DID_TERMS)
    empty = (None, None, None, None, None, None, None)

    def fit_launch(pdf):
        import numpy
        import pandas

        t = pdf["treated"].to_numpy(dtype=numpy.float64)
        post = pdf["post"].to_numpy(dtype=numpy.float64)
        x = numpy.column_stack(
            [numpy.ones(len(pdf)), t, post, t * post, pdf["date_num"].to_numpy(dtype=numpy.float64)]
        )
        y = pdf["y"].to_numpy(dtype=numpy.float64, na_value=numpy.nan)
        rows = fit(x, y) or [empty]
        launch = int(pdf["launch_id"].iloc[0])
        cols = ["variable", "coef", "std_err", "z", "p_value", "ci_low", "ci_high"]
        out = pandas.DataFrame(rows, columns=cols)
        out.insert(0, "launch_id", launch)
        return out

    fitted = launch_panels(clean, calendar).groupBy("launch_id").applyInPandas(fit_launch, BATCH_SCHEMA)
    launches = calendar.select(F.col("launch_id").cast("bigint")).distinct()
    return launches.join(fitted, "launch_id", "left")


def panels_before_launch(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """``launch_panels`` without ``post``, for the periods that ended before each launch."""
    last_day = F.date_add("date", F.when(F.col("period") == "week", 6).otherwise(0))
    dated = launch_panels(clean, calendar).join(calendar.select("launch_id", "launch_date", "period"), "launch_id")
    return dated.where(last_day < F.col("launch_date")).select("launch_id", "date", "treated", "y", "date_num")


PRETREND_TERMS = ["Intercept", "treated", "date_num", "treated:date_num"]


def launch_pretrends(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """How much faster the treated outcome grew than the control's before each launch.

    ``trend_gap`` is the ``treated:date_num`` coefficient on the panel periods that
    ended before the launch, with HC1 errors. It is NULL where those periods do not
    identify it. A gap unlike 0 speaks against the lift estimate.
    """
    fit = regression.hc1_fitter(PRETREND_TERMS)

    def fit_launch(pdf):
        import numpy
        import pandas

        t, date = (pdf[c].to_numpy(dtype=numpy.float64) for c in ("treated", "date_num"))
        y = pdf["y"].to_numpy(dtype=numpy.float64, na_value=numpy.nan)
        rows = fit(numpy.column_stack([numpy.ones(len(pdf)), t, date, t * date]), y)
        gap = rows[-1][1:5] if rows else (None,) * 4
        columns = ["launch_id", "periods", "trend_gap", "std_err", "z", "p_value"]
        return pandas.DataFrame([(int(pdf["launch_id"].iloc[0]), pdf["date"].nunique(), *gap)], columns=columns)

    fitted = panels_before_launch(clean, calendar).groupBy("launch_id").applyInPandas(
        fit_launch, "launch_id bigint, periods bigint, trend_gap double, std_err double, z double, p_value double"
    )
    return calendar.select(F.col("launch_id").cast("bigint")).distinct().join(fitted, "launch_id", "left").fillna(0, ["periods"])


# --- how large a lift chance alone gives ---------------------------------------------


def placebo_lifts(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """(launch_id, placebo_date, lift): each launch's regression as if it had happened earlier.

    Only periods that ended before the launch are used, so nothing in them is its doing. Every
    period start with two periods before it and two from it on is tried once; dates at which
    the regression can't be fitted are left out. A launch's panel has two rows per period at
    most, so one task fits all of its placebos.
    """
    fit = regression.hc1_fitter(DID_TERMS)
    effect = DID_TERMS.index("treated:post")

    def fit_placebos(pdf):
        import numpy
        import pandas

        t, number = (pdf[c].to_numpy(dtype=numpy.float64) for c in ("treated", "date_num"))
        y = pdf["y"].to_numpy(dtype=numpy.float64, na_value=numpy.nan)
        found = []
        for date in sorted(pdf["date"].unique())[2:-1]:
            post = (pdf["date"] >= date).to_numpy(dtype=numpy.float64)
            rows = fit(numpy.column_stack([numpy.ones(len(pdf)), t, post, t * post, number]), y)
            if rows and numpy.isfinite(rows[effect][1]):
                found.append((int(pdf["launch_id"].iloc[0]), date, rows[effect][1]))
        return pandas.DataFrame(found, columns=["launch_id", "placebo_date", "lift"])

    return panels_before_launch(clean, calendar).groupBy("launch_id").applyInPandas(fit_placebos, "launch_id bigint, placebo_date date, lift double")


def launch_holdout(lifts: DataFrame, placebos: DataFrame) -> DataFrame:
    """Per launch, how many placebos give a lift as large as its own, in either direction.

    ``lifts`` is the result of ``did_launch_batch``. Differences below a millionth count as equal.
    """
    own = lifts.groupBy("launch_id").agg(F.max(F.when(F.col("variable") == "treated:post", F.col("coef"))).alias("lift"))
    both = own.join(placebos.select("launch_id", F.col("lift").alias("placebo")), "launch_id", "left")
    large = F.abs("placebo") > F.abs("lift") - 1e-6
    counted = both.groupBy("launch_id", "lift").agg(F.count("placebo").alias("placebos"), F.count_if(large).alias("as_large"))
    known = F.col("lift").isNotNull()
    return counted.select(
        "launch_id", "lift", "placebos", F.when(known, F.col("as_large")).alias("as_large"),
        F.when(known & (F.col("placebos") > 0), F.col("as_large") / F.col("placebos")).alias("chance_share"),
    )
