"""Schemas of the stored tables and of the derived reports."""

from __future__ import annotations

from pyspark.sql import types as T

FACT_SALES = T.StructType([
    T.StructField("sales_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amt", T.DoubleType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("cust_id", T.StringType()),
])

# Sales staging keeps the sale time as the text found in the file.
STG_SALES_RAW = T.StructType([
    f if f.name != "transaction_date" else T.StructField("transaction_date", T.StringType())
    for f in FACT_SALES.fields
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating_score", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

STG_PRODUCTS_RAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

QUERY_HISTORY = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("total_elapsed_time", T.LongType()),
    T.StructField("rows_produced", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "fact_sales": FACT_SALES,
    "stg_sales_raw": STG_SALES_RAW,
    "dim_products": DIM_PRODUCTS,
    "stg_products_raw": STG_PRODUCTS_RAW,
    "landed_files": LANDED_FILES,
    "api_responses": API_RESPONSES,
    "query_history": QUERY_HISTORY,
}
