"""Feed value text.  The feed sends every number as a string: decimals with
their two places ("1234.50", "-3.00"), integers as plain digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column) -> Column:
    """Decimal or integer to its plain text; NULL stays NULL."""
    return c.cast("string")


def json_string_or_null(text: Column) -> Column:
    """A JSON string literal of ``text``, or JSON ``null``."""
    return F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))


def json_array(*items: Column) -> Column:
    """A JSON array of strings; NULL items are written as ``null``."""
    return F.to_json(F.array(*items))


def date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def with_value(fields: Column, value_json: Column) -> Column:
    """``fields`` as a JSON object whose last member, ``value``, is JSON already.

    The value is put in as text, whatever its size, instead of being parsed."""
    head = F.to_json(fields, {"ignoreNullFields": "false"})
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"value":'), F.coalesce(value_json, F.lit("null")), F.lit("}"))
