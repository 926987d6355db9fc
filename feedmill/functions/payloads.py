"""Parse JSON responses against a declared schema and report validation errors."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.binding import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct of the declared fields; null unless it is one complete JSON object.

    Numeric strings are coerced, and a value of the wrong type becomes null without affecting other
    values. Text that matches the schema is parsed once; only the rest falls back to lenient parsing.
    """
    # from_json ignores content after the first value. The "closed" sentinel detects an early stop.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    strict = F.from_json(
        wrapped,
        f"value struct<{fields_ddl}>, closed boolean, unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    string_fields_ddl = re.sub(r"\b(bigint|double|boolean)\b", "string", fields_ddl)
    # Unlike from_json, a variant nulls out only the array elements that are not objects.
    lenient = F.try_variant_get(
        F.try_parse_json(text), "$", f"struct<{string_fields_ddl}>"
    )
    coerced = lenient.try_cast(f"struct<{fields_ddl}>")

    def select_result(parsed: Column) -> Column:
        matches_schema = parsed["closed"] & parsed["unparsed"].isNull()
        return F.when(matches_schema, parsed["value"]).when(
            _is_single_json_object(text), coerced
        )

    return bind(strict, select_result)


def _is_single_json_object(text: Column) -> Column:
    json_array = F.concat(F.lit("["), text, F.lit("]"))
    return (
        text.rlike(r"\A\s*\{")
        & (F.json_array_length(json_array) == 1)
        & F.try_parse_json(json_array).isNotNull()
    )


def get_json_error(body: Column, parsed: Column, is_valid: Column) -> Column:
    """Return a response's error code, or null if valid. ``parsed`` must have an ``ok`` field."""
    return (
        F.when(is_valid, None)
        .when(is_blank(body), "no_body")
        .when(parsed.isNull(), "not_json")
        .when(parsed["ok"] == 0, "refused")
        .otherwise("missing_data")
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return text.isNull() | (text == "")


def check_required_columns(required_cols: Iterable[str]) -> Column:
    """Return ``missing_<column>`` for the first null required column, or null if all are set."""
    return F.coalesce(
        *[F.when(F.isnull(name), f"missing_{name}") for name in required_cols]
    )
