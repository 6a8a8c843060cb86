"""JSON parsing that preserves the distinction between numbers and strings.

The prices ``73500.5`` and ``"73500.5"`` represent different amounts, but Spark's JSON reader
would return the same string for both. Documents are therefore parsed as variants, and scalars
are stored as *mixed* values: a struct with the number in ``num`` or the string in ``txt``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

MIXED_SCHEMA = "struct<num:double,txt:string>"

# Variants are limited to 128 MiB. Documents below this threshold cannot approach that limit.
LONG_DOCUMENT_BYTES = 8 * 2**20

_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Variant types accepted as text. Variants drop trailing zeros, so 12.0 is a DECIMAL(2,0);
# integer literals only become decimals when they overflow a bigint.
_TEXT_TYPES = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))"
_NUMBER_TYPES = r"\A(?:BIGINT|DECIMAL|DOUBLE)"

# Numbers that a variant would misrepresent: integers beyond decimal precision get rounded,
# and long whole numbers written with a zero fraction become indistinguishable from integers.
_LONG_INTEGER = r"-?[1-9][0-9]{38,}+(?![-+.eE]|\s*+:)"
_LONG_FRACTION = r"-?[1-9][0-9]{18,}+\.0++(?![-+.eE0-9])"
_INTEGER_MARKER = uuid.uuid4().hex


def object_schema(*variant_fields: str, **typed_fields: str) -> str:
    """Build a JSON object's DDL schema from variant field names and explicitly typed fields.

    In the parsed object, a missing key is a SQL null and a JSON null is a variant null.
    """
    fields = {**dict.fromkeys(variant_fields, "variant"), **typed_fields}
    return f"struct<{','.join(f'`{key}`:{schema}' for key, schema in fields.items())}>"


def array_schema(element_schema: str) -> str:
    """Build a JSON array's DDL schema."""
    return f"array<{element_schema}>"


def allow_duplicate_keys(documents: DataFrame) -> DataFrame:
    """Configure the DataFrame's session to accept duplicate JSON keys, keeping the last value.

    Spark has only a session-wide setting for this, and by default rejects the whole document.
    """
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return documents


def parse_document(
    text: Column, schema: str, name_column: str | Column | None = None
) -> Column:
    """Parse ``text`` as JSON, returning null for any part that does not match ``schema``.

    A document that exceeds the variant size limit is parsed as one variant per array element.
    If any element is still too large, the job fails with the value of ``name_column`` in the error.
    """
    text = _preserve_long_numbers(text)
    full_document = _parse_if_valid(
        text, lambda wrapped: try_variant_get(wrapped, "$[0]", schema)
    )
    data_type = DataType.fromDDL(schema)
    as_strings = from_json(
        text, _replace_element_type(StringType(), data_type), _STRICT_JSON_OPTIONS
    )
    document_name = lit("a document") if name_column is None else name_column
    parse_error = raise_error(
        concat_ws(" ", lit("Cannot parse a list entry of"), document_name)
    )
    per_element = bind_document(
        from_json(
            text, _replace_element_type(VariantType(), data_type), _STRICT_JSON_OPTIONS
        ),
        lambda parsed: when(
            _count_entries(parsed, data_type) < _count_entries(as_strings, data_type),
            parse_error,
        ).otherwise(parsed.try_cast(data_type)),
    )
    return coalesce(full_document, when(_is_long_and_valid(text), per_element))


def is_document(text: Column) -> Column:
    """Check whether ``text`` is valid JSON."""
    text = _preserve_long_numbers(text)
    return _parse_if_valid(text, lambda _: lit(True)).isNotNull() | _is_long_and_valid(
        text
    )


def bind_document(document: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to ``document``, parsing it only once however often it is referenced."""
    return transform(array(document), extract)[0]


def is_missing(value: Column) -> Column:
    """Check whether ``value`` is absent or a JSON null."""
    return value.isNull() | is_variant_null(value)


def mixed_number(number: Column) -> Column:
    """Wrap ``number`` in a mixed value, preserving nulls."""
    return when(number.isNotNull(), _mixed_struct(number, lit(None)))


def as_mixed(value: Column) -> Column:
    """Convert a JSON number or string to a mixed value; return null for other types."""
    variant_type = schema_of_variant(value)
    null = lit(None)
    from_string = when(
        _has_integer_marker(value), _mixed_struct(_strip_integer_marker(value), null)
    ).otherwise(_mixed_struct(null, value))
    return when(variant_type == "STRING", from_string).when(
        variant_type.rlike(_NUMBER_TYPES), _mixed_struct(value, null)
    )


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double; return null for other types."""
    return as_mixed(value)["num"]


def as_text(value: Column) -> Column:
    """Convert a JSON string or integer to a string; return null for other types."""
    return when(
        schema_of_variant(value).rlike(_TEXT_TYPES), _strip_integer_marker(value)
    )


def mixed_as_json(value: Column) -> Column:
    """Convert a mixed value to a variant, which Spark serializes as a JSON number or string."""
    return coalesce(value["num"].cast("variant"), value["txt"].cast("variant"))


def _preserve_long_numbers(text: Column) -> Column:
    """Rewrite long integers as marked strings and add an exponent to long numbers ending in .0."""

    def replace_numbers(document: Column, pattern: str, replacement: str) -> Column:
        # Each match resumes token by token from the previous one, skipping digits inside strings.
        other_tokens = (
            rf'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{pattern})[0-9-][-+.eE0-9]*+)*+'
        )
        return regexp_replace(
            document, rf"\G({other_tokens})({pattern})", f"$1{replacement}"
        )

    rewritten = replace_numbers(
        replace_numbers(text, _LONG_FRACTION, "$2e0"),
        _LONG_INTEGER,
        f'"{_INTEGER_MARKER}$2"',
    )
    # Numbers are only read as object values, and anchoring on the colon is the fastest pre-check.
    return when(text.rlike(r":\s*+-?[0-9]{19}"), rewritten).otherwise(text)


def _has_integer_marker(value: Column) -> Column:
    return value.cast("string").startswith(_INTEGER_MARKER)


def _strip_integer_marker(value: Column) -> Column:
    return replace(value.cast("string"), lit(_INTEGER_MARKER))


def _parse_if_valid(text: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to an array with the document at index 0; return null for invalid JSON.

    ``try_parse_json`` stops after the first value and ignores trailing content. Wrapping the
    text in an array that must end with a random sentinel rejects such input.
    """
    return bind_document(
        try_parse_json(_wrap_with_sentinel(text)),
        lambda wrapped: when(
            try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL,
            extract(wrapped),
        ),
    )


def _is_long_and_valid(text: Column) -> Column:
    """Check for a long, valid JSON document using the streaming parser, which has no size limit."""
    elements = from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_long = octet_length(text) >= LONG_DOCUMENT_BYTES
    return when(is_long, get(elements, 1).eqNullSafe(_END_SENTINEL)).otherwise(False)


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def _replace_element_type(element_type: DataType, data_type: DataType) -> DataType:
    """Return ``data_type`` with ``element_type`` as the element type of its outermost arrays."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_element_type(element_type, f.dataType))
                for f in data_type
            ]
        )
    return ArrayType(element_type) if isinstance(data_type, ArrayType) else data_type


def _count_entries(document: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_count_entries(document[f.name], f.dataType) for f in data_type), lit(0)
        )
    return (
        coalesce(array_size(document), lit(0))
        if isinstance(data_type, ArrayType)
        else lit(0)
    )


def _mixed_struct(number: Column, text: Column) -> Column:
    return struct(number.cast("double").alias("num"), text.cast("string").alias("txt"))
