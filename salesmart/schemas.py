"""Explicit schemas as DDL strings. No types are inferred, so a product code such as ``007`` stays a string."""

# The six sale fields, in the column order of a delivered file.
SALE_FIELDS = (
    "customer_id",
    "product_id",
    "quantity",
    "sale_amount",
    "region",
    "sale_time",
)
SALE_SCHEMA = (
    "customer_id bigint, product_id string, quantity int, sale_amount decimal(18,2), "
    "region string, sale_time timestamp_ntz"
)
RAW_SALE_SCHEMA = ", ".join(f"{field} string" for field in SALE_FIELDS)
STORED_SALE_SCHEMA = f"id bigint, {SALE_SCHEMA}"

# ``second_name`` is the family name, ``surname`` the patronymic and ``region`` a province.
NAME_FIELDS = ("first_name", "second_name", "surname")
LOCATION_FIELDS = ("region", "city", "address")
PERSON_FIELDS = (
    *NAME_FIELDS,
    *LOCATION_FIELDS,
    "birthdate",
    "registered_at",
    "category",
)
PERSON_SCHEMA = (
    "first_name string, second_name string, surname string, region string, city string, "
    "address string, birthdate date, registered_at timestamp_ntz, category int"
)
CUSTOMER_SCHEMA = f"id bigint, {PERSON_SCHEMA}"
SIGNUP_SCHEMA = f"signup_no bigint, {PERSON_SCHEMA}"

# Maximum length, in characters, of each stored string column.
MAX_LENGTHS = {
    "product_id": 20,
    "first_name": 50,
    "second_name": 50,
    "surname": 50,
    "region": 50,
    "city": 50,
    "address": 200,
}

WEEKLY_KEY = ("run_date", "region", "product_id")
WEEKLY_AGGREGATE_SCHEMA = "run_date date, region string, product_id string, quantity bigint, sale_amount decimal(28,2), aov double"

DELIVERY_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz"

# Exports of the manually maintained spreadsheet: a row number followed by the raw string values.
SHEET_SCHEMAS = {
    "goods": "sheet_row bigint, product_id string, price string",
    "cities": "sheet_row bigint, region string, city string, population string",
    "addresses": "sheet_row bigint, region string, city string, address string",
    "person_names": "sheet_row bigint, kind string, spelling string, gender string",
}

_EXPORTED_AGGREGATE_SCHEMA = WEEKLY_AGGREGATE_SCHEMA.replace(
    "decimal(28,2)", "decimal(18,2)"
)

# Schemas of the Parquet tables in a data folder. The last three are exports from another warehouse.
DATASET_SCHEMAS = {
    "batch_files": DELIVERY_SCHEMA,
    "batch_rows": f"file_id bigint, {RAW_SALE_SCHEMA}",
    "shop_orders": STORED_SALE_SCHEMA,
    "shop_customers": CUSTOMER_SCHEMA,
    "signups": SIGNUP_SCHEMA,
    **SHEET_SCHEMAS,
    "warehouse_sales": (
        "id bigint, run_date date, region string, product_id string, quantity int, "
        "sale_amount decimal(18,2), sale_time timestamp_ntz"
    ),
    "warehouse_staging": f"id bigint, {_EXPORTED_AGGREGATE_SCHEMA}",
    "warehouse_serving": f"row_no bigint, {_EXPORTED_AGGREGATE_SCHEMA}, load_at timestamp_ntz",
}
