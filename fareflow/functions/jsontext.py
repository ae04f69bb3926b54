"""Exact JSON type checks on raw text, through Spark's VARIANT type.

``from_json`` coerces any scalar to text for a string field; these helpers
keep the JSON type visible instead, so a number where a string was expected
reads as null rather than as its digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

# Spark's parser also takes Python-like text: single quotes, NaN and infinities.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(text, kind: str) -> Column:
    """The text read as one JSON value of ``kind``; null when it is anything
    else, text after the value included.

    Spark's parsers stop after the first value.  Inside an array and inside an
    object, whatever follows the value breaks at least one of the two.
    """
    t = _col(text)
    listed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<{kind}>", STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), f"v {kind}", STRICT)["v"]
    return F.when((F.size(listed) == 1) & named.isNotNull(), F.get(listed, 0))


def parse(text) -> Column:
    """The text as a VARIANT, null when it is not one valid JSON value.  An
    object that repeats a member name has no certain meaning and gives null."""
    return _whole(text, "variant")


def elements(text) -> Column:
    """The elements of a text that is one JSON array, each a VARIANT of its
    own, so that only a single element is limited in size; else null."""
    return _whole(text, "array<variant>")


def is_object(v) -> Column:
    """True when the variant is a JSON object (false for null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v, name: str) -> Column:
    """A member of a JSON object as a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def member_kind(v, name: str) -> Column:
    """``absent``, ``null``, or the member's variant type name."""
    m = member(v, name)
    return (
        F.when(m.isNull(), F.lit("absent"))
        .when(F.is_variant_null(m), F.lit("null"))
        .otherwise(F.schema_of_variant(m))
    )


def string_member(v, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def integer_member(v, name: str) -> Column:
    """A member's value as INT when it is a JSON integer that fits, else null."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m).isin(*_INTEGER_TYPES), F.try_variant_get(m, "$", "int"))


def object_array_size(text) -> Column:
    """Element count when the text is one JSON array whose elements are all
    JSON objects (``[]`` included), else null."""
    found = elements(text)
    all_objects = F.forall(found, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    return F.when(all_objects, F.size(found))


def _with_variants(kind: DataType) -> DataType:
    """``kind`` with a VARIANT in place of every text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_variants(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_with_variants(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _texts_only(value: Column, kind: DataType) -> Column:
    """A value of ``_with_variants(kind)`` as ``kind``; what is no text is null."""
    if isinstance(kind, StructType):
        members = [_texts_only(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*members))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda e: _texts_only(e, kind.elementType))
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def typed(text, kind: DataType) -> Column:
    """JSON text as a value of ``kind``, where members that are absent or of
    another type are null: a number is not read as its digits."""
    return _texts_only(F.from_json(_col(text), _with_variants(kind), STRICT), kind)
