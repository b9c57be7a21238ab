"""Validate backend submissions against a transaction schema.

Each function takes the schema fields to validate against, defaulting to version 1.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.avro import Field
from txfeatures.functions.values import is_finite, is_full_match, rounded_amount
from txfeatures.schemas import TIMESTAMP_MILLIS, USER

V1_FIELDS = (
    Field(USER, "int"),
    Field(TIMESTAMP_MILLIS, "long"),
    Field("amount", "float"),
    Field("currency", "string"),
    Field("counterpart_id", "int"),
)


def valid(submissions: DataFrame, fields: Sequence[Field] = V1_FIELDS) -> DataFrame:
    """Return the valid submissions as typed transactions, each with its ``submission_id``."""
    present_fields = _get_present_fields(submissions, fields)
    typed_cols = (_cast_field(field).alias(field.name) for field in present_fields)
    return submissions.filter(_is_valid(present_fields)).select(
        "submission_id", *typed_cols
    )


def rejected(submissions: DataFrame, fields: Sequence[Field] = V1_FIELDS) -> DataFrame:
    """Return the submissions that fail validation, unchanged."""
    return submissions.filter(~_is_valid(_get_present_fields(submissions, fields)))


def find_validation_errors(
    submissions: DataFrame, fields: Sequence[Field] = V1_FIELDS
) -> DataFrame:
    """Return one row per submission and invalid field: ``missing``, ``not_integer`` or ``out_of_range``."""
    reasons = (
        _rejection_reason(field).alias(_source_column_name(field))
        for field in _get_present_fields(submissions, fields)
    )
    validation_results = submissions.select("submission_id", *reasons)
    return validation_results.unpivot(
        "submission_id", None, "field_name", "reason"
    ).dropna(subset="reason")


def _source_column_name(field: Field) -> str:
    return "occurred_at" if field.name == TIMESTAMP_MILLIS else field.name


def _get_present_fields(submissions: DataFrame, fields: Sequence[Field]) -> list[Field]:
    return [
        field for field in fields if _source_column_name(field) in submissions.columns
    ]


def _cast_field(field: Field) -> Column:
    value = F.col(_source_column_name(field))
    if field.name == TIMESTAMP_MILLIS:
        value = F.unix_millis(value)
    elif field.name == "amount":
        value = rounded_amount(value)
    return value.try_cast(field.spark_type)


def _rejection_reason(field: Field) -> Column:
    """Return the field's validation error, or null if it is valid."""
    value = F.col(_source_column_name(field))
    null_reason = F.lit("missing" if field.null_branch is None else None).cast("string")
    reason = F.when(value.isNull(), null_reason)
    if field.kind in ("float", "double"):
        return reason.when(~is_finite(value.cast(field.spark_type)), "out_of_range")
    if field.kind in ("int", "long") and field.name != TIMESTAMP_MILLIS:
        reason = reason.when(~is_full_match(value, "-?[0-9]+"), "not_integer")
    return reason.when(_cast_field(field).isNull(), "out_of_range")


def _is_valid(fields: Sequence[Field]) -> Column:
    return reduce(and_, (_rejection_reason(field).isNull() for field in fields))
