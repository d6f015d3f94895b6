"""Parsing of JSON partial-update bodies, distinguishing absent fields from explicit nulls."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    md5,
    schema_of_variant,
    struct,
    when,
)

from tallyloom.functions.evaluation import with_columns_once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_change(
    df: DataFrame, fields: Sequence[str], nullable: Collection[str]
) -> DataFrame:
    """Parse each row's JSON ``body`` into a ``change`` column, which is null if the body is invalid.

    A body is valid if it is a single JSON object in which each of ``fields`` is absent, a string
    or, for ``nullable`` fields, null. Other keys are ignored, and duplicate keys use the last value.
    ``change.<field>`` is null for an absent field and otherwise a struct with the new ``value``.
    """
    body = col("body")
    # from_json ignores anything after the first value. To detect trailing content, wrap the body
    # in an array and append a sentinel that the body cannot contain.
    sentinel = md5(body)
    wrapped_body = concat(lit("["), body, lit(',{"_end":"'), sentinel, lit('"}]'))
    # Variants preserve the JSON type; a string schema would silently coerce the number 17 to text.
    fields_ddl = ", ".join(f"{field}: variant" for field in fields)
    parsed_df = with_columns_once(
        df,
        _values=from_json(
            wrapped_body, f"array<struct<{fields_ddl}, _end: string>>", _STRICT_JSON
        ),
        _names=json_object_keys(body),
    )

    checks = [col("_names").isNotNull(), get("_values", 1)["_end"] == sentinel]
    field_updates = []
    for field in fields:
        is_present = array_contains("_names", field)
        value = get("_values", 0)[field]
        allowed_types = ["STRING", "VOID"] if field in nullable else ["STRING"]
        checks.append(~is_present | schema_of_variant(value).isin(allowed_types))
        field_updates.append(
            when(is_present, struct(value.cast("string").alias("value"))).alias(field)
        )
    change = when(reduce(and_, checks), struct(*field_updates))
    return with_columns_once(parsed_df, change=change).drop("_values", "_names")


def names_field(field: str) -> Column:
    """Check whether the row's ``change`` is valid and sets or clears ``field``."""
    return col("change")[field].isNotNull()


def get_new_value(field: str) -> Column:
    return col("change")[field]["value"]


def patch_validation_error(fields: Sequence[str]) -> Column:
    """Return the error code if the row's ``change`` is an invalid or empty patch, otherwise null."""
    has_any_field = reduce(or_, map(names_field, fields))
    return when(col("change").isNull(), "invalid").when(~has_any_field, "empty_patch")
