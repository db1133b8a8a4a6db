"""Declared schemas of the provider feeds, the delivery metadata and the unified table.

Schemas are fixed and declared here; nothing is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivery metadata every loaded feed row carries after its provider columns.
DELIVERY_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("delivered_at", T.TimestampType()),
]

CRITIC_FIELDS = [
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_year", T.StringType()),
    T.StructField("critic_score_percentage", T.StringType()),
    T.StructField("top_critic_score", T.StringType()),
    T.StructField("total_critic_reviews_counted", T.StringType()),
]

AUDIENCE_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("audience_avg", T.DoubleType()),
    T.StructField("audience_count", T.LongType()),
    T.StructField("domestic_gross", T.LongType()),
]

GROSS_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("box_office_gross_usd", T.LongType()),
]

BUDGET_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("marketing", T.LongType()),
]

UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("unified_title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("critic_score_pct", T.IntegerType()),
        T.StructField("top_critic_score", T.DoubleType()),
        T.StructField("total_critic_reviews", T.IntegerType()),
        T.StructField("audience_avg_score", T.DoubleType()),
        T.StructField("total_audience_ratings", T.LongType()),
        T.StructField("domestic_gross", T.LongType()),
        T.StructField("international_gross", T.LongType()),
        T.StructField("production_budget", T.LongType()),
        T.StructField("marketing_spend", T.LongType()),
    ]
)

UNIFIED_COLUMNS = [f.name for f in UNIFIED_SCHEMA.fields]
KEY = ["unified_title", "year"]
# The nine value columns of a unified row, in output order.
METRIC_COLUMNS = UNIFIED_COLUMNS[2:]
