"""Validate warehouse receipt exports and select the rows to load into the receipts table.

Unlike invoice files, exports are validated per row: invalid rows are rejected and the rest are loaded.
"""

from pyspark.sql import DataFrame

from billsieve.functions import text
from billsieve.functions.sql import case_when, aliased_columns
from billsieve.operators.skew import broadcast_if_small, restrict
from billsieve.schemas import DELIVERY_KEY, RECEIPT_EXPORTS, RECEIPT_LINE_KEY

_FIELD_PARSERS = {
    "receipt_date": text.iso_date,
    "uom_quantity": text.to_integer,
    "quantity": text.to_integer,
    "received": text.to_integer,
    "remaining": text.to_integer,
    "unit_price": text.to_double,
}


def validate(exports: DataFrame) -> DataFrame:
    """Parse export rows into typed fields and flag parse failures. Blank fields become null.

    `reason` identifies the first non-blank field that failed to parse, and `value` holds its raw value.
    """
    passthrough_columns = [
        name for name in RECEIPT_EXPORTS.names if name not in _FIELD_PARSERS
    ]
    error_conditions = {
        name: f"raw_{name} <> '' AND {name} IS NULL" for name in _FIELD_PARSERS
    }
    reason = case_when(
        (f"BAD_{name.upper()}", condition)
        for name, condition in error_conditions.items()
    )
    invalid_value = f"CASE {' '.join(f'WHEN {condition} THEN raw_{name}' for name, condition in error_conditions.items())} END"
    return (
        exports.selectExpr(
            *passthrough_columns,
            *(f"trim({name}) AS raw_{name}" for name in _FIELD_PARSERS),
        )
        .select(
            "*",
            *aliased_columns(
                **{
                    name: parser(f"raw_{name}")
                    for name, parser in _FIELD_PARSERS.items()
                }
            ),
        )
        .select(
            *RECEIPT_EXPORTS.names, *aliased_columns(reason=reason, value=invalid_value)
        )
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "value")


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, identified by file and row number."""
    return validated.filter("reason IS NOT NULL").select(
        *DELIVERY_KEY, "row_no", "reason", "value"
    )


def get_new_receipts(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to append: for each new filename, the valid rows from the earliest delivery that has any."""
    earliest_deliveries = (
        filter_valid(validated)
        .groupBy("filename")
        .agg(*aliased_columns(arrived_at="min(arrived_at)"))
    )
    new_deliveries = earliest_deliveries.join(
        existing.select("filename").distinct(), "filename", "left_anti"
    )
    return restrict(filter_valid(validated), broadcast_if_small(new_deliveries))


def get_latest_receipts(validated: DataFrame) -> DataFrame:
    """Return each order line's valid rows from the latest delivery that has any. Key comparison is null-safe."""
    key_columns = aliased_columns(
        line=f"struct({', '.join(RECEIPT_LINE_KEY)})",
        delivery="struct(arrived_at, filename)",
    )
    valid_rows = filter_valid(validated).select("*", *key_columns)
    latest_deliveries = valid_rows.groupBy("line").agg(
        *aliased_columns(delivery="max(delivery)")
    )
    return restrict(valid_rows, latest_deliveries).drop("line", "delivery")
