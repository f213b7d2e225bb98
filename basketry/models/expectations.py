"""Data quality checks that every build must pass: 32 on the staging models and 37 on the marts."""

from basketry.functions.labels import (
    DAY_NAMES,
    DAY_PARTS,
    HOURS,
    OTHER_DAY_PART,
    OTHER_SEGMENT,
    SEGMENTS,
    WEEKDAYS,
)
from basketry.models.marts import FACT_TABLE, FEATURES_TABLE
from basketry.models.staging import LINE_TABLES
from basketry.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)

# Valid dataset splits for an order. The lines of test orders are withheld.
EVAL_SETS = ("prior", "train", "test")
REORDER_FLAGS = (0, 1)


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [NotNull(model, column), Unique(model, column)]


# days_since_prior_order has no not-null check because it is expected to be null on each user's first order.
STAGING_CHECKS = (
    *_primary_key_checks("stg_orders", "order_id"),
    *_not_null_checks(
        "stg_orders", "user_id", "order_number", "order_dow", "order_hour_of_day"
    ),
    AcceptedValues("stg_orders", "eval_set", EVAL_SETS),
    AcceptedValues("stg_orders", "order_dow", WEEKDAYS),
    AcceptedValues("stg_orders", "order_hour_of_day", HOURS),
    *_not_null_checks(
        "stg_order_products", "order_id", "product_id", "add_to_cart_order", "reordered"
    ),
    NotNull("stg_order_products", "source_eval_set"),
    AcceptedValues("stg_order_products", "reordered", REORDER_FLAGS),
    AcceptedValues("stg_order_products", "source_eval_set", tuple(LINE_TABLES)),
    Relationship("stg_order_products", "order_id", "stg_orders"),
    Relationship("stg_order_products", "product_id", "stg_products"),
    UniqueCombination("stg_order_products", "order_id,product_id,source_eval_set"),
    *_primary_key_checks("stg_products", "product_id"),
    *_not_null_checks("stg_products", "product_name", "aisle_id", "department_id"),
    Relationship("stg_products", "aisle_id", "stg_aisles"),
    Relationship("stg_products", "department_id", "stg_departments"),
    *_primary_key_checks("stg_aisles", "aisle_id"),
    NotNull("stg_aisles", "aisle"),
    *_primary_key_checks("stg_departments", "department_id"),
    NotNull("stg_departments", "department"),
)

MART_CHECKS = (
    *_primary_key_checks("dim_date", "date_key"),
    *_not_null_checks(
        "dim_date", "order_dow", "order_hour_of_day", "day_name", "time_of_day_bucket"
    ),
    AcceptedValues("dim_date", "day_name", DAY_NAMES),
    AcceptedValues("dim_date", "time_of_day_bucket", (*DAY_PARTS, OTHER_DAY_PART)),
    *_primary_key_checks("dim_product", "product_id"),
    *_not_null_checks("dim_product", "product_name", "aisle", "department"),
    *_primary_key_checks("dim_user", "user_id"),
    *_not_null_checks("dim_user", "total_orders", "customer_segment"),
    AcceptedValues("dim_user", "customer_segment", (*SEGMENTS, OTHER_SEGMENT)),
    *_primary_key_checks(FACT_TABLE, "order_product_key"),
    *_not_null_checks(FACT_TABLE, "order_id", "product_id", "user_id"),
    AcceptedValues(FACT_TABLE, "reordered", REORDER_FLAGS),
    Relationship(FACT_TABLE, "order_id", "stg_orders"),
    Relationship(FACT_TABLE, "product_id", "dim_product"),
    Relationship(FACT_TABLE, "user_id", "dim_user"),
    Relationship(FACT_TABLE, "date_key", "dim_date"),
    *_primary_key_checks(FEATURES_TABLE, "user_product_key"),
    *_not_null_checks(
        FEATURES_TABLE, "user_id", "product_id", "times_purchased", "reorder_rate"
    ),
    Relationship(FEATURES_TABLE, "user_id", "dim_user"),
    Relationship(FEATURES_TABLE, "product_id", "dim_product"),
    AcceptedRange(FEATURES_TABLE, "reorder_rate", 0, 1),
)

ALL_CHECKS = (*STAGING_CHECKS, *MART_CHECKS)
