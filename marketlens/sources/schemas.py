"""Declared schemas of the raw exports and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

PARAM_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# One row per exported analytics event; every field is nullable.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_params", T.ArrayType(PARAM_ENTRY)),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

LAUNCH_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("launch_id", T.LongType()),
        T.StructField("treated_field", T.StringType()),
        T.StructField("treated_value", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LABELS = ["source", "medium", "campaign"]
GRAIN = ["event_date", *LABELS]

FACT_MEASURES = [
    "impressions",
    "clicks",
    "sessions",
    "conversions",
    "conversions_incl_null",
]
FACT_RATIOS = [
    "ctr",
    "cvr",
    "aov",
    "session_to_purchase_rate",
    "cvr_incl_null",
    "aov_incl_null",
]
FACT_COLUMNS = [*GRAIN, *FACT_MEASURES, "revenue", *FACT_RATIOS]

FACT_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in LABELS]
    + [T.StructField(c, T.LongType()) for c in FACT_MEASURES]
    + [T.StructField("revenue", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in FACT_RATIOS]
)

CUSTOMER_COLUMNS = [
    "user_pseudo_id",
    "device_category",
    "country",
    "platform",
    "first_seen_date",
    "last_seen_date",
    "recency_days",
    "sessions_count",
    "total_events",
    "purchases_count",
    "total_revenue",
    "avg_order_value",
    "purchase_per_session",
]

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[:4]]
    + [T.StructField(c, T.DateType()) for c in CUSTOMER_COLUMNS[4:6]]
    + [T.StructField(c, T.LongType()) for c in CUSTOMER_COLUMNS[6:10]]
    + [T.StructField(c, T.DoubleType()) for c in CUSTOMER_COLUMNS[10:]]
)
