"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines as they land: the eight till fields plus landing metadata.
RAW_LINE_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
]
RAW_LINES = T.StructType(
    RAW_LINE_FIELDS
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in RAW_LINE_FIELDS]

PRICE_TYPE = T.DecimalType(18, 4)
REVENUE_TYPE = T.DecimalType(29, 4)

CLEAN_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", REVENUE_TYPE),
    ]
)

WORKBOOK_ARCHIVES = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("report_key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reply_text", T.StringType()),
        T.StructField("finish_reason", T.StringType()),
        T.StructField("output_tokens", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

# The nine churn-model inputs, in model order.
CHURN_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "n_products",
    "avg_basket",
    "avg_days_between_purchases",
    "r_score",
    "f_score",
    "m_score",
]

SEGMENT_INSIGHT = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("insight", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

INSIGHT_DOCUMENT = T.StructType(
    [
        T.StructField("executive_summary", T.StringType()),
        T.StructField("segment_insights", T.ArrayType(SEGMENT_INSIGHT)),
        T.StructField("top_recommendations", T.ArrayType(T.StringType())),
        T.StructField("churn_alert", T.StringType()),
    ]
)

PARSED_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("report_key", T.StringType()),
        T.StructField("parsed", T.BooleanType()),
    ]
    + list(INSIGHT_DOCUMENT.fields)
)

OVERALL_METRICS = T.StructType(
    [
        T.StructField("total_customers", T.LongType()),
        T.StructField("churn_rate", T.DoubleType()),
        T.StructField("avg_revenue_per_customer", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("high_churn_risk_customers", T.LongType()),
    ]
)

SEGMENT_METRICS = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("customers", T.LongType()),
        T.StructField("avg_recency", T.DoubleType()),
        T.StructField("avg_frequency", T.DoubleType()),
        T.StructField("avg_monetary", T.DoubleType()),
        T.StructField("churn_rate", T.DoubleType()),
        T.StructField("avg_churn_probability", T.DoubleType()),
    ]
)
