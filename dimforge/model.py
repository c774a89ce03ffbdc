"""The sales warehouse model: staging columns, typed columns, table schemas and the
constraints the audit enforces.  Everything else is driven from these lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 text columns of an exported sales file, in file (CSV) order.
STAGING_COLUMNS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

INTEGER_COLUMNS = [
    "id", "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "product_reviews",
]
DECIMAL_COLUMNS = ["product_price", "sale_total_price", "product_weight", "product_rating"]
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

# Exact decimal type of the typed staging columns.
RAW_DECIMAL = T.DecimalType(38, 18)
MONEY = T.DecimalType(12, 2)
WEIGHT = T.DecimalType(12, 3)
RATING = T.DecimalType(3, 1)

# Warehouse columns that a staged decimal is rounded into, used for overflow checks.
DECIMAL_TARGETS = {
    "product_price": MONEY,
    "sale_total_price": MONEY,
    "product_weight": WEIGHT,
    "product_rating": RATING,
}


def typed_name(column: str) -> str:
    """Name of a staging column after typing: ``id`` becomes ``source_row_id``."""
    return "source_row_id" if column == "id" else column


def typed_type(column: str) -> T.DataType:
    if column in INTEGER_COLUMNS:
        return T.IntegerType()
    if column in DECIMAL_COLUMNS:
        return RAW_DECIMAL
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


TYPED_SCHEMA = T.StructType(
    [T.StructField(typed_name(c), typed_type(c), True) for c in STAGING_COLUMNS]
)


WAREHOUSE_SCHEMAS = {
    "dim_date": "date_key int, date date, year smallint, month smallint, day smallint, quarter smallint",
    "dim_pet": "pet_id bigint, pet_type string, pet_name string, pet_breed string",
    "dim_customer": (
        "customer_id bigint, customer_src_id int, first_name string, last_name string, age int, "
        "email string, country string, postal_code string, pet_id bigint"
    ),
    "dim_seller": (
        "seller_id bigint, seller_src_id int, first_name string, last_name string, email string, "
        "country string, postal_code string"
    ),
    "dim_pet_category": "pet_category_id bigint, name string",
    "dim_supplier": (
        "supplier_id bigint, supplier_key string, name string, contact string, email string, "
        "phone string, address string, city string, country string"
    ),
    "dim_store": (
        "store_id bigint, store_key string, name string, location string, city string, "
        "state string, country string, phone string, email string"
    ),
    "dim_product": (
        "product_id bigint, product_src_id int, name string, category string, price decimal(12,2), "
        "quantity int, weight decimal(12,3), color string, size string, brand string, "
        "material string, description string, rating decimal(3,1), reviews int, "
        "release_date date, expiry_date date, pet_category_id bigint, supplier_id bigint"
    ),
    "fact_sales": (
        "sale_id bigint, sale_date_key int, customer_id bigint, seller_id bigint, "
        "product_id bigint, store_id bigint, quantity int, unit_price decimal(12,2), "
        "total_price decimal(12,2), source_row_id int, loaded_at timestamp"
    ),
}

# Tables in the order a refresh builds them: each wave depends only on earlier waves.
LOAD_WAVES = [
    ["dim_date", "dim_pet_category", "dim_supplier", "dim_store", "dim_pet", "dim_seller"],
    ["dim_customer", "dim_product"],
    ["fact_sales"],
]
TABLES = [t for wave in LOAD_WAVES for t in wave]

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_pet": "pet_id",
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_pet_category": "pet_category_id",
    "dim_supplier": "supplier_id",
    "dim_store": "store_id",
    "dim_product": "product_id",
    "fact_sales": "sale_id",
}

NATURAL_KEYS = {
    "dim_date": ["date"],
    "dim_pet": ["pet_type", "pet_name", "pet_breed"],
    "dim_customer": ["customer_src_id"],
    "dim_seller": ["seller_src_id"],
    "dim_pet_category": ["name"],
    "dim_supplier": ["supplier_key"],
    "dim_store": ["store_key"],
    "dim_product": ["product_src_id"],
}

NOT_NULL_COLUMNS = [
    ("dim_date", "date"), ("dim_date", "year"), ("dim_date", "month"), ("dim_date", "day"),
    ("dim_date", "quarter"),
    ("dim_customer", "customer_src_id"),
    ("dim_seller", "seller_src_id"),
    ("dim_pet_category", "name"),
    ("dim_supplier", "supplier_key"),
    ("dim_store", "store_key"),
    ("dim_product", "product_src_id"),
    ("fact_sales", "loaded_at"),
]

# (child table, child column, parent table, parent key)
FOREIGN_KEYS = [
    ("dim_customer", "pet_id", "dim_pet", "pet_id"),
    ("dim_product", "pet_category_id", "dim_pet_category", "pet_category_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_sales", "sale_date_key", "dim_date", "date_key"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
]

# Business-key fields hashed into surrogate natural keys, in hash order.
SUPPLIER_KEY_FIELDS = [
    "supplier_name", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
]
STORE_KEY_FIELDS = ["store_name", "store_location", "store_city", "store_state", "store_country"]

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("sender", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("declared_records", T.LongType(), True),
])
