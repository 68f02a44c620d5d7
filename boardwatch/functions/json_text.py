"""Strict JSON type checking and validation built on Spark's permissive JSON functions.

`from_json` coerces any value to a string, stops after the first value, and may return partial
results for a malformed object. A single regular parse is enough for nearly all rows. Only
ambiguous rows are parsed again as variants, which preserve each value's JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from boardwatch.schemas import BOOLEAN, INT, STRING, make_schema

# Populated by the parser when any part of the input fails to parse.
_CORRUPT_RECORD_COLUMN = "_flaw"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_VARIANT_NAMES = {STRING: "STRING", INT: "BIGINT", BOOLEAN: "BOOLEAN"}

# Matches strings that the parser may have coerced from a non-string JSON value.
_COERCED_TEXT_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)'


def parse_first_object(text: Column, schema: StructType) -> Column:
    """Parse the first JSON value in `text` as a struct; null unless it is a complete object.

    String fields accept any value as its JSON text; other fields are null on a type mismatch.
    For duplicate keys, the last value is used. The schema must be flat.
    """
    checked_types = (INT, BOOLEAN)

    def parse_with_variants(parsed: Column, as_strings: Column) -> Column:
        # Variants cannot represent some values, such as objects with duplicate keys. In that case,
        # fall back to the initially parsed values that match their source text.
        fallback_fields = [
            F.when(parsed[name].cast(STRING) == as_strings[name], parsed[name]).alias(
                name
            )
            for name in schema.names
        ]
        return _let(
            _parse(text, _to_variant_schema(schema, checked_types)),
            lambda variants: F.coalesce(
                F.when(
                    variants[_CORRUPT_RECORD_COLUMN].isNull(),
                    _cast_variants(variants, schema, checked_types),
                ),
                F.struct(fallback_fields),
            ),
        )

    def accept_or_reparse(parsed: Column) -> Column:
        reparsed = _let(
            _parse(text, make_schema(**dict.fromkeys(schema.names, STRING))),
            lambda as_strings: F.when(
                as_strings[_CORRUPT_RECORD_COLUMN].isNull(),
                parse_with_variants(parsed, as_strings),
            ),
        )
        # A failed parse costs as much as dozens of successful ones, so skip clearly invalid input.
        may_be_object = _starts_with_object(text) & text.contains("}")
        fast_path = F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        )
        return fast_path.when(may_be_object, reparsed)

    return _let(_parse(text, schema), accept_or_reparse)


def parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse all of `text` into a struct of `shape` and `fields`.

    The shape is 'object', 'not_object' (exactly one JSON value of another type) or 'not_json'.
    A field is null unless the input is an object with a value of exactly the declared type.
    """

    def accept_or_reparse(parsed: Column) -> Column:
        fields = F.get(parsed["values"], 0)
        coercion_flags = [
            value.rlike(_COERCED_TEXT_PATTERN)
            for value in _iter_text_fields(fields, schema)
        ]
        is_unambiguous = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(parsed["values"]) == 1)
            & fields.isNotNull()
            & ~F.greatest(*coercion_flags, F.lit(False))
            & (~text.contains("]") | _is_single_value(text))
        )
        return F.when(is_unambiguous, _build_parse_result("object", fields)).otherwise(
            _validate_and_parse(text, schema)
        )

    # Wrap the input in an array so that trailing content becomes an error or a second element.
    wrapped = F.concat(F.lit('{"values":['), text, F.lit("]}"))
    return _let(
        _parse(wrapped, make_schema(values=ArrayType(schema))), accept_or_reparse
    )


def _validate_and_parse(text: Column, schema: StructType) -> Column:
    wrapped = F.concat(F.lit('{"":'), text, F.lit("}"))
    has_standard_syntax = _parse(wrapped, make_schema())[
        _CORRUPT_RECORD_COLUMN
    ].isNull()
    fields = _let(
        _parse(text, _to_variant_schema(schema, _VARIANT_NAMES)),
        lambda variants: _cast_variants(variants, schema, _VARIANT_NAMES),
    )
    null_struct = F.lit(None).cast(schema)
    return (
        F.when(
            ~(_is_single_value(text) & has_standard_syntax),
            _build_parse_result("not_json", null_struct),
        )
        .when(_starts_with_object(text), _build_parse_result("object", fields))
        .otherwise(_build_parse_result("not_object", null_struct))
    )


def _starts_with_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _is_single_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value by wrapping it in an array.

    Appending a sentinel element detects input that closes the array early.
    """

    def wrapped_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return wrapped_length("]").eqNullSafe(1) & wrapped_length(",0]").eqNullSafe(2)


def _build_parse_result(shape: str, fields: Column) -> Column:
    return F.struct(F.lit(shape).alias("shape"), fields.alias("fields"))


def _parse(text: Column, schema: StructType) -> Column:
    return F.from_json(
        text,
        make_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
        _STRICT_JSON_OPTIONS,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _to_variant_schema(
    data_type: DataType, checked_types: Collection[DataType]
) -> DataType:
    """Replace each leaf of `data_type` that is in `checked_types` with VariantType."""
    if isinstance(data_type, StructType):
        return make_schema(
            **{
                field.name: _to_variant_schema(field.dataType, checked_types)
                for field in data_type
            }
        )
    return VariantType() if data_type in checked_types else data_type


def _cast_variants(
    value: Column, data_type: DataType, checked_types: Collection[DataType]
) -> Column:
    """Cast the variant leaves of `value` to match `data_type`; type mismatches become null."""
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                _cast_variants(value[f.name], f.dataType, checked_types).alias(f.name)
                for f in data_type
            ]
        )
    if data_type not in checked_types:
        return value
    return F.when(
        F.schema_of_variant(value) == _VARIANT_NAMES[data_type],
        value.try_cast(data_type),
    )


def _iter_text_fields(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_text_fields(value[field.name], field.dataType)
    elif data_type == STRING:
        yield value
