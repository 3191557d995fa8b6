"""Marketplace table definitions: columns, keys and the constraints enforced on load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERSON_ID_COL = "customer_unique_id"
PURCHASED_AT_COL = "order_purchase_timestamp"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(21, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    ``key`` is the primary key and ``not_null`` lists additional required columns. ``parents`` maps
    each foreign key column to the referenced table, whose primary key has the same name.
    ``file_ending`` is the file name suffix that identifies the table's file in a CSV directory.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)
    file_ending: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def mandatory(self) -> tuple[str, ...]:
        """The columns that must not be null."""
        return self.key + self.not_null

    def with_columns(self, **columns: DataType) -> Table:
        """Return a copy of this definition with the given columns prepended."""
        return replace(
            self, schema=StructType(schema(**columns).fields + self.schema.fields)
        )


CATEGORY_TRANSLATION = Table(
    "category_translation",
    schema(product_category_name=TEXT, product_category_name_english=TEXT),
    key=("product_category_name",),
    file_ending="category_name_translation.csv",
)

SELLERS = Table(
    "sellers",
    schema(
        seller_id=TEXT, seller_zip_code_prefix=INT, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
    max_lengths={"seller_state": 2},
    file_ending="sellers_dataset.csv",
)

# The "lenght" misspelling matches the source files.
PRODUCTS = Table(
    "products",
    schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    key=("product_id",),
    file_ending="products_dataset.csv",
)

# A customer_id is issued per checkout; customer_unique_id identifies the person across orders.
CUSTOMERS = Table(
    "customers",
    schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
    not_null=(PERSON_ID_COL,),
    max_lengths={"customer_state": 2},
    file_ending="customers_dataset.csv",
)

ORDERS = Table(
    "shop_orders",
    schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
    key=("order_id",),
    parents={"customer_id": CUSTOMERS},
    file_ending="orders_dataset.csv",
)

ITEMS = Table(
    "order_items",
    schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    key=("order_id", "order_item_id"),
    parents={"order_id": ORDERS, "product_id": PRODUCTS, "seller_id": SELLERS},
    file_ending="order_items_dataset.csv",
)

PAYMENTS = Table(
    "order_payments",
    schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    key=("order_id", "payment_sequential"),
    parents={"order_id": ORDERS},
    file_ending="order_payments_dataset.csv",
)

REVIEWS = Table(
    "order_reviews",
    schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    parents={"order_id": ORDERS},
    file_ending="order_reviews_dataset.csv",
)

GEOLOCATION = Table(
    "geolocation",
    schema(
        geolocation_zip_code_prefix=INT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    max_lengths={"geolocation_state": 2},
    file_ending="geolocation_dataset.csv",
)

# The nine base tables in load order. Foreign keys only reference earlier stages, so the tables
# within a stage can be loaded concurrently.
LOAD_STAGES = (
    (CATEGORY_TRANSLATION, SELLERS, PRODUCTS, CUSTOMERS),
    (ORDERS,),
    (ITEMS, PAYMENTS, REVIEWS, GEOLOCATION),
)
BASE_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)
TABLES_BY_NAME = {table.name: table for table in BASE_TABLES}

# Review IDs and entire review rows can be duplicated, so the load adds a sequential surrogate key.
KEYED_REVIEWS = replace(REVIEWS.with_columns(review_pk=LONG), key=("review_pk",))

# Change log: each row is a full snapshot of an order after the update.
ORDER_UPDATES = Table(
    "order_updates", ORDERS.with_columns(update_id=LONG, updated_at=TIMESTAMP).schema
)

# Unparsed records from a directory of CSV files; record_id increases within each file.
CSV_RECORDS = Table(
    "csv_records",
    schema(record_id=LONG, file_name=TEXT, is_header=BOOLEAN, raw_text=TEXT),
    key=("record_id",),
)

# Physical lines of CSV files, without line feeds; line_id increases within each file.
CSV_LINES = Table(
    "csv_file_lines",
    schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    key=("line_id",),
)

QUARANTINE = Table(
    "quarantine",
    schema(batch_id=TEXT, record_id=LONG, table_name=TEXT, outcome=TEXT, raw_text=TEXT),
)

PREDICTIONS = Table(
    "predictions",
    schema(customer_unique_id=TEXT, churn_risk_score=DOUBLE, scored_at=TIMESTAMP),
    key=(PERSON_ID_COL,),
)
