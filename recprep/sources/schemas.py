"""Input schemas and validation of required columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ColumnRequirements = Mapping[str, tuple[type[DataType], ...]]

# Review columns required by every job.
RATING_COLUMNS: ColumnRequirements = {
    "customer_id": (StringType,),
    "product_id": (StringType,),
    "star_rating": (NumericType,),
}

# Columns required to detect duplicate deliveries of a review.
DELIVERY_COLUMNS: ColumnRequirements = {
    **RATING_COLUMNS,
    "review_id": (IntegralType, StringType),
    "loaded_at": (TimestampType, TimestampNTZType),
}

CHANGE_COLUMNS: ColumnRequirements = {
    **RATING_COLUMNS,
    "change_id": (IntegralType,),
    "change_type": (StringType,),
    "product_category": (StringType,),
    "review_id": (IntegralType, StringType),
    "review_date": (DateType,),
}

REQUEST_COLUMNS: ColumnRequirements = {
    "pair_id": (IntegralType,),
    "source_domain": (StringType,),
    "target_domain": (StringType,),
    "minimum_reviews": (IntegralType,),
    "maximum_reviews": (IntegralType,),
}

# Explicit schemas for streams and for empty stores, which have no files to infer a schema from.
RATING_SCHEMA = "customer_id string, product_id string, star_rating int"
REVIEW_SCHEMA = (
    "review_id bigint, customer_id string, product_id string, star_rating int, "
    "helpful_votes int, total_votes int, verified_purchase boolean, review_headline string, "
    "review_body string, review_date date, loaded_at timestamp"
)
CATEGORY_REVIEW_SCHEMA = f"{REVIEW_SCHEMA}, product_category string"
CHANGE_SCHEMA = (
    "change_id bigint, change_type string, product_category string, review_id bigint, "
    "customer_id string, product_id string, star_rating int, review_date date, "
    "changed_at timestamp"
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, required: ColumnRequirements, table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a SchemaError listing all missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, allowed_types in required.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual_types[name], allowed_types):
            expected = " or ".join(data_type.typeName() for data_type in allowed_types)
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
