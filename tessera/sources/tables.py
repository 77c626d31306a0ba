"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips footer-based inference, fails fast when a file
does not match, and lets the scan prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHURN_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Label",
]

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(("order_id", L), ("product_id", S), ("seller_id", L),
                           ("date", T.DateType()), ("num_pieces_sold", S),
                           ("bill_raw_text", S)),
    "shop_products": _schema(("product_id", S), ("product_name", S), ("price", S)),
    "shop_sellers": _schema(("seller_id", L), ("seller_name", S), ("daily_target", L)),
    "churn_customers": _schema(*[(name, S) for name in CHURN_COLUMNS]),
    "ride_pickups": _schema(("date_time", S), ("lat", D), ("lon", D), ("base", S)),
    "ride_messages": _schema(("key", T.BinaryType()), ("value", T.BinaryType()),
                             ("topic", S), ("partition", I), ("offset", L),
                             ("timestamp", T.TimestampType()), ("timestampType", I)),
    "text_lines": _schema(("path", S), ("line_no", I), ("value", S)),
    "partial_counts": _schema(("value", S)),
    "company_names": _schema(("pos", L), ("value", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
