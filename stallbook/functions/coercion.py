"""Lenient type coercion for feed strings. Malformed values never fail a load.

* Strings are truncated to the field width.
* Numbers use the longest numeric prefix, or 0, rounded half away from zero and then clamped.
* Dates and timestamps must be `yyyy-MM-dd` with an optional time; anything else becomes null.
* Booleans are `true` or `false` (case-insensitive), or else parsed as numbers (non-zero is true).

Results are independent of ANSI mode and the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.catalog import Field
from stallbook.functions.basics import (
    ColumnOrName,
    as_column,
    first_matching_label,
    let,
)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_BITS = {"int": 32, "bigint": 64}
_TEMPORAL_TYPES = ("date", "timestamp_ntz")

# Every column underflows or overflows past these; an exact cast of 1e-99999999 would take hours.
_NEGLIGIBLE, _ENORMOUS = 1e-40, 1e40


def coerce(text: ColumnOrName, field: Field, lenient: bool = True) -> Column:
    """Cast a string to the field's type. Unless `lenient`, invalid numbers or booleans are null."""
    if field.type == "string":
        return (
            as_column(text)
            if field.width is None
            else F.substring(text, 1, field.width)
        )
    if field.type in _TEMPORAL_TYPES:
        return to_temporal(text, field.type)
    if not lenient:
        return as_column(text).try_cast(field.type)
    return to_boolean(text) if field.type == "boolean" else to_number(text, field.type)


def to_number(text: ColumnOrName, type_name: str) -> Column:
    """Parse an int, bigint or decimal: `$5` gives 0, `1,299` gives 1 and `1.2e3` gives 1200."""
    text = as_column(text)
    dtype = _NumberType.named(type_name)

    def round_and_clamp(prefix: Column) -> Column:
        bound = (
            F.when(prefix.startswith("-"), dtype.low)
            .otherwise(dtype.high)
            .cast(type_name)
        )
        zero = F.lit(0).cast(type_name)
        return F.when(_is_zero(prefix), zero).otherwise(
            F.coalesce(dtype.fit(prefix), bound)
        )

    coerced = let(_numeric_prefix(text), round_and_clamp)
    return F.when(dtype.needs_repair(text), coerced).otherwise(text.try_cast(type_name))


def to_temporal(text: ColumnOrName, type_name: str) -> Column:
    """Parse a date or timestamp. Dates drop the time; timestamps default to midnight."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?\z"),
        text.try_cast(type_name),
    )


def to_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean. `false` needs no special case because it coerces to 0."""
    return as_column(text).rlike(r"(?i)\Atrue\z") | (to_number(text, "int") != 0)


def has_key_default(field: Field) -> bool:
    """Return whether nulls in this key column can be filled. Temporal types have no zero value."""
    return field.type not in _TEMPORAL_TYPES


def blank_value(field: Field) -> Column:
    """Return the value an empty field coerces to: '', 0, or null for temporal types."""
    default = "" if field.type == "string" else 0
    return F.lit(default if has_key_default(field) else None).cast(field.type)


def with_key_default(value: ColumnOrName, field: Field) -> Column:
    """Fill nulls in a typed key column with '' for strings and 0 for numbers."""
    return F.coalesce(value, blank_value(field))


def coercion_warning(text: ColumnOrName, field: Field, in_key: bool) -> Column:
    """Return the first applicable warning code, or null if lenient coercion preserves the value."""
    text = as_column(text)
    if field.type == "string":
        warning = F.when(coerce(text, field) != text, "truncated")
    elif field.type in _TEMPORAL_TYPES:
        warning = F.when(coerce(text, field).isNull(), "bad_date")
    elif field.type == "boolean":
        warning = F.when(~text.rlike(r"(?i)\A(?:true|false|0|1)\z"), "bad_boolean")
    else:
        warning = _number_warning(text, _NumberType.named(field.type))
    null_warning = "defaulted" if in_key and has_key_default(field) else None
    return F.when(text.isNull(), null_warning).otherwise(warning)


@dataclass(frozen=True)
class _NumberType:
    """A numeric type and its range. Values with up to `safe_digits` integer digits always fit."""

    name: str
    safe_digits: int
    places: int
    low: str
    high: str

    @classmethod
    def named(cls, name: str) -> _NumberType:
        if name in _INTEGER_BITS:
            bound = 2 ** (_INTEGER_BITS[name] - 1)
            return cls(name, len(str(bound)) - 1, 0, str(-bound), str(bound - 1))
        decimal_match = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", name)
        if decimal_match is None:
            raise ValueError(f"no lenient conversion to {name}")
        precision, scale = map(int, decimal_match.groups())
        max_value = f"{'9' * (precision - scale)}.{'9' * scale}"
        return cls(name, precision - scale, scale, f"-{max_value}", max_value)

    def needs_repair(self, text: Column) -> Column:
        """Return false for strings that are safe to cast directly, which is the common case."""
        integer_pattern = f"[0-9]{{1,{self.safe_digits}}}" if self.safe_digits else "0"
        fraction_pattern = rf"(?:\.[0-9]{{1,{self.places}}})?" if self.places else ""
        return ~text.rlike(rf"\A-?{integer_pattern}{fraction_pattern}\z")

    def fit(self, prefix: Column) -> Column:
        """Round and cast to this type, returning null on overflow."""
        rounded = prefix.try_cast(f"decimal(38,{self.places})")
        return F.when(
            F.abs(prefix.try_cast("double")) < _ENORMOUS, rounded.try_cast(self.name)
        )


def _numeric_prefix(text: Column) -> Column:
    return F.regexp_extract(text, rf"\A *({_NUMBER_PATTERN})", 1)


def _is_zero(prefix: Column) -> Column:
    return (prefix == "") | (F.abs(prefix.try_cast("double")) < _NEGLIGIBLE)


def _number_warning(text: Column, dtype: _NumberType) -> Column:
    def classify_prefix(prefix: Column) -> Column:
        return first_matching_label(
            {
                "no_number": prefix == "",
                "trailing_text": prefix != F.ltrim(text),
                "clamped": ~_is_zero(prefix) & dtype.fit(prefix).isNull(),
                "rounded": _required_scale(prefix) > dtype.places,
            }
        )

    return F.when(dtype.needs_repair(text), let(_numeric_prefix(text), classify_prefix))


def _required_scale(number: Column) -> Column:
    """Return the decimal position of a numeric string's last non-zero digit, or null for zero."""
    digits = F.regexp_replace(number, "[eE].*|[^0-9]", "")
    last_nonzero_pos = F.nullifzero(F.length(F.rtrim(digits, F.lit("0"))))
    mantissa_scale = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(number, "[eE](.*)", 1).try_cast("double")
    return (
        mantissa_scale - (F.length(digits) - last_nonzero_pos) - F.zeroifnull(exponent)
    )
