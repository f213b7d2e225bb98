"""Explicit schemas for all source tables the library reads."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def _build_schema(*base_fields: StructField, **types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


# The hour is a string to preserve the source's zero padding in the raw layer.
ORDER_SCHEMA = _build_schema(
    order_id=BIGINT,
    user_id=BIGINT,
    eval_set=TEXT,
    order_number=BIGINT,
    order_dow=BIGINT,
    order_hour_of_day=TEXT,
    days_since_prior_order=DOUBLE,
)
LINE_SCHEMA = _build_schema(
    order_id=BIGINT, product_id=BIGINT, add_to_cart_order=BIGINT, reordered=BIGINT
)
PRODUCT_SCHEMA = _build_schema(
    product_id=BIGINT, product_name=TEXT, aisle_id=BIGINT, department_id=BIGINT
)
AISLE_SCHEMA = _build_schema(aisle_id=BIGINT, aisle=TEXT)
DEPARTMENT_SCHEMA = _build_schema(department_id=BIGINT, department=TEXT)


@dataclass(frozen=True)
class RawTable:
    """A raw-layer table and its source CSV file."""

    name: str
    file_name: str
    schema: StructType

    @property
    def id_column(self) -> str:
        return self.schema.names[0]


# Listed in the order in which an export's files are loaded.
RAW_TABLES = (
    RawTable("raw_orders", "orders.csv", ORDER_SCHEMA),
    RawTable("raw_products", "products.csv", PRODUCT_SCHEMA),
    RawTable("raw_aisles", "aisles.csv", AISLE_SCHEMA),
    RawTable("raw_departments", "departments.csv", DEPARTMENT_SCHEMA),
    RawTable("raw_order_products_prior", "order_products__prior.csv", LINE_SCHEMA),
    RawTable("raw_order_products_train", "order_products__train.csv", LINE_SCHEMA),
)

SCHEMAS = {
    **{table.name: table.schema for table in RAW_TABLES},
    "delivered_orders": _build_schema(
        *ORDER_SCHEMA, delivery_no=BIGINT, sent_at=TIMESTAMP
    ),
    "delivered_lines": _build_schema(
        *LINE_SCHEMA, source_eval_set=TEXT, delivery_no=BIGINT, sent_at=TIMESTAMP
    ),
    "source_files": _build_schema(
        file_id=BIGINT, folder=TEXT, file_name=TEXT, header_line=TEXT
    ),
    "source_records": _build_schema(record_id=BIGINT, file_id=BIGINT, body=TEXT),
}
