"""Layout of the order-line tables: declared schemas, column groups and labels.

Every job takes its column names from here, so a caller with another layout can
pass its own lists instead of these defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed order lines, in landing order of the columns. Declared so that no job
# depends on schema inference of text files.
RAW_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_type", T.StringType()),
    ("days_shipping_real", T.IntegerType()),
    ("days_shipping_scheduled", T.IntegerType()),
    ("benefit_per_order", T.DoubleType()),
    ("sales_per_customer", T.DoubleType()),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.IntegerType()),
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_first_name", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_last_name", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_zipcode", T.IntegerType()),
    ("department_id", T.LongType()),
    ("department_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_customer_id", T.LongType()),
    ("order_date_raw", T.StringType()),
    ("order_id", T.LongType()),
    ("order_item_cardprod_id", T.LongType()),
    ("order_item_discount", T.DoubleType()),
    ("order_item_discount_rate", T.DoubleType()),
    ("order_item_id", T.LongType()),
    ("order_item_product_price", T.DoubleType()),
    ("order_item_profit_ratio", T.DoubleType()),
    ("order_item_quantity", T.IntegerType()),
    ("sales", T.DoubleType()),
    ("order_item_total", T.DoubleType()),
    ("order_profit_per_order", T.DoubleType()),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("order_zipcode", T.IntegerType()),
    ("product_card_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_description", T.StringType()),
    ("product_image", T.StringType()),
    ("product_name", T.StringType()),
    ("product_price", T.DoubleType()),
    ("product_status", T.IntegerType()),
    ("shipping_date_raw", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("landing_file", T.StringType()),
    ("landed_at", T.TimestampType()),
]

RAW_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_LINE_FIELDS])
RAW_LINE_COLUMNS = [n for n, _ in RAW_LINE_FIELDS]

# Column names of the original export's CSV header, mapped to the snake-case
# names used everywhere else. Header text must match the export exactly.
RAW_HEADER_RENAMES: dict[str, str] = {
    "Type": "order_type",
    "Days for shipping (real)": "days_shipping_real",
    "Days for shipment (scheduled)": "days_shipping_scheduled",
    "Benefit per order": "benefit_per_order",
    "Sales per customer": "sales_per_customer",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery_risk",
    "Category Id": "category_id",
    "Category Name": "category_name",
    "Customer City": "customer_city",
    "Customer Country": "customer_country",
    "Customer Fname": "customer_first_name",
    "Customer Id": "customer_id",
    "Customer Lname": "customer_last_name",
    "Customer Segment": "customer_segment",
    "Customer State": "customer_state",
    "Customer Zipcode": "customer_zipcode",
    "Department Id": "department_id",
    "Department Name": "department_name",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Market": "market",
    "Order City": "order_city",
    "Order Country": "order_country",
    "Order Customer Id": "order_customer_id",
    "order date (DateOrders)": "order_date_raw",
    "Order Id": "order_id",
    "Order Item Cardprod Id": "order_item_cardprod_id",
    "Order Item Discount": "order_item_discount",
    "Order Item Discount Rate": "order_item_discount_rate",
    "Order Item Id": "order_item_id",
    "Order Item Product Price": "order_item_product_price",
    "Order Item Profit Ratio": "order_item_profit_ratio",
    "Order Item Quantity": "order_item_quantity",
    "Sales": "sales",
    "Order Item Total": "order_item_total",
    "Order Profit Per Order": "order_profit_per_order",
    "Order Region": "order_region",
    "Order State": "order_state",
    "Order Status": "order_status",
    "Order Zipcode": "order_zipcode",
    "Product Card Id": "product_card_id",
    "Product Category Id": "product_category_id",
    "Product Name": "product_name",
    "Product Price": "product_price",
    "Product Status": "product_status",
    "shipping date (DateOrders)": "shipping_date_raw",
    "Shipping Mode": "shipping_mode",
}

# Personal and junk columns that never leave bronze, under their standard names.
SENSITIVE_COLUMNS = [
    "customer_email",
    "customer_password",
    "customer_street",
    "product_description",
    "product_image",
]

# The same columns under the original export's CSV headers.
SENSITIVE_EXPORT_HEADERS = [
    "Customer Email",
    "Customer Password",
    "Customer Street",
    "Product Description",
    "Product Image",
]

# A line is named by these two columns; a null item id is one value.
LINE_KEY = ["order_id", "order_item_id"]

# Rows missing any of these never reach silver.
REQUIRED_COLUMNS = ["order_id", "customer_id", "order_date"]

# Date-time text layout of order_date_raw and shipping_date_raw.
DATE_TIME_PATTERN = "M/d/yyyy H:mm"

# The four delivery outcomes, matched exactly (case and spaces count).
LATE = "Late delivery"
ON_TIME = "Shipping on time"
ADVANCE = "Advance shipping"
CANCELED = "Shipping canceled"
DELIVERY_STATUSES = [LATE, ON_TIME, ADVANCE, CANCELED]

# Table names inside a source folder, one Parquet file or folder each.
ORDER_LINES = "order_lines_raw"
STATUS_UPDATES = "order_status_updates"
LANDING_FILES = "landing_files"
PRODUCT_VIEWS = "product_views"
SHIPPING_MODES = "shipping_modes"

BRONZE_STAMP_COLUMNS = ["ingestion_timestamp", "source_file_name", "order_date"]
SILVER_STAMP_COLUMNS = ["shipping_date", "silver_timestamp"]


def bronze_columns(raw_columns: list[str] | None = None) -> list[str]:
    """Column order of the bronze table."""
    return list(raw_columns or RAW_LINE_COLUMNS) + BRONZE_STAMP_COLUMNS


def silver_columns(raw_columns: list[str] | None = None) -> list[str]:
    """Column order of the silver table."""
    drop = set(SENSITIVE_COLUMNS)
    return [c for c in bronze_columns(raw_columns) if c not in drop] + SILVER_STAMP_COLUMNS
