"""Table schemas and the fixed lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction feed, in file order: CSV exports bind fields by position.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_time", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("balance_before", T.DoubleType()),
    T.StructField("balance_after", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
KEY = "transaction_id"
LABEL = "is_fraud"

# Customer behaviour profiles, the input of segmentation.
PROFILE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("total_transaction_amount", T.DoubleType()),
    T.StructField("average_transaction_amount", T.DoubleType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("average_balance_before", T.DoubleType()),
    T.StructField("unique_merchants", T.LongType()),
    T.StructField("fraud_count", T.LongType()),
])
PROFILE_MEASURES = [f.name for f in PROFILE_SCHEMA.fields[1:]]

# Categorical columns the fraud models take as integer codes, in feature order.
CATEGORY_COLUMNS = ["transaction_type", "account_type", "payment_method", "device_type", "location"]

# Numeric fraud features, in model order; the category codes follow them.
FRAUD_NUMERIC_FEATURES = [
    "amount", "balance_before", "balance_after", "balance_change", "hour", "day_of_week",
    "day_of_month", "is_unusual_time", "zero_balance_after", "amount_to_balance_ratio",
]
FRAUD_FEATURES = FRAUD_NUMERIC_FEATURES + [f"{c}_encoded" for c in CATEGORY_COLUMNS]

# Features the Isolation Forest grows on, in order.
ANOMALY_FEATURES = [
    "amount", "balance_before", "balance_after", "balance_change", "hour",
    "is_unusual_time", "amount_to_balance_ratio",
]

# Names of the three fraud classifiers, in comparison order (ties go to the earlier).
MODEL_NAMES = ["Logistic Regression", "Decision Tree", "Random Forest"]

# Segment names given by the ranking cascade, in cascade order, then the remainder.
SEGMENT_VIP = "High Spending / VIP Customers"
SEGMENT_RISK = "High Risk / Fraud Prone Customers"
SEGMENT_BALANCE = "High Balance Customers"
SEGMENT_STANDARD = "Standard Retail Customers"

# Defaults the prediction service applies to absent request keys.
REQUEST_DEFAULT_TIME = "12:00:00"
REQUEST_DEFAULT_DATE = "2026-01-01"
REQUEST_DEFAULT_CATEGORY = "Unknown"
