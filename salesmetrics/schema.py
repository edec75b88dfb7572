"""Column layouts of the retail tables.

The fact table is delivered as versioned invoice lines; the analytics
database holds three tables (customers, products, transactions).  Keys are
64-bit integers and money is DECIMAL(10,2) per line.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(20, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", MONEY),
])

TRANSACTIONS = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("order_date", T.DateType()),
    T.StructField("revenue", MONEY),
])

INVOICE_LINES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("order_date", T.DateType()),
    T.StructField("revenue", MONEY),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

RAW_VALUE_COLUMNS = ["invoice_id", "customer_id", "product_id", "quantity",
                     "unit_price", "order_date", "revenue"]

# Table name -> (schema, primary key columns, maximum string lengths).
TABLE_SPECS = {
    "customers": (CUSTOMERS, ["customer_id"], {"customer_name": 100, "country": 50}),
    "products": (PRODUCTS, ["product_id"], {"product_name": 150, "category": 50}),
    "transactions": (TRANSACTIONS, ["invoice_id"], {}),
}

LINE_KEY = ["invoice_id", "line_no"]
