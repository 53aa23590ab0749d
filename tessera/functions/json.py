"""JSON field expressions for people records.

Lines are parsed with ``from_json`` under a declared schema. ``name`` and ``age`` are
declared as ``variant`` so that the JSON type of the value stays visible: a valid person
has a JSON string name, and an age counts only when it is a JSON number without a
fractional part (``30`` and ``30.0`` give 30; ``"30"``, ``29.5``, ``null`` give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tessera.functions.columns import as_column

# Declared schema of one JSON Lines people record.
PERSON_JSON_SCHEMA = (
    "name variant, age variant, address struct<city: string, state: string>, "
    "favorite_color string, tags array<string>"
)

STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(value, schema: StructType) -> Column:
    """Parse a string that is exactly one JSON object into a struct of ``schema``; anything else gives null.

    Spark's parser stops where its value ends, whatever follows. So the string is read as the first element of an array
    whose second element is a mark: only if the parser reaches the mark was there nothing else before it. The mark is a hash of
    the string, which therefore cannot contain it."""
    value = as_column(value)
    mark = "mark"
    while mark in {name.lower() for name in schema.names}:
        mark += "_"
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{mark}":"'), F.sha2(value, 256), F.lit('"}]'))
    elements = F.from_json(marked, ArrayType(StructType([*schema, StructField(mark, StringType())])), STRICT_JSON)
    # Bound to a variable, the array is parsed once.
    whole = lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[mark] == F.sha2(value, 256)), F.get(found, F.lit(0)).dropFields(mark))
    return F.get(F.transform(F.array(elements), whole), F.lit(0))


def parse_person(value) -> Column:
    """Parse a line that is exactly one JSON object into the people struct; anything else gives null."""
    return parse_object(value, StructType.fromDDL(PERSON_JSON_SCHEMA))


def json_string(field: Column) -> Column:
    """The text of a variant holding a JSON string, else null."""
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")
    )


def json_integral(field: Column) -> Column:
    """A variant JSON number without a fractional part, as bigint; anything else null."""
    kind = F.schema_of_variant(field)
    as_double = F.try_variant_get(field, "$", "double")
    integral_number = (
        kind.isin(*_INTEGER_TYPES)
        | (kind.startswith("DECIMAL") & F.try_variant_get(field, "$", "string").rlike(r"^-?[0-9]+(\.0*)?$"))
        | ((kind == "DOUBLE") & (as_double == F.floor(as_double)))
    )
    whole = F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint")) \
        .otherwise(F.try_variant_get(field, "$", "decimal(38,0)").try_cast("bigint"))
    return F.when(integral_number, whole)


def person_columns(parsed: Column) -> dict[str, Column]:
    """Typed people columns from a parsed struct: name, age, city, state, favorite_color."""
    return {
        "name": json_string(parsed["name"]),
        "age": json_integral(parsed["age"]),
        "city": parsed["address"]["city"],
        "state": parsed["address"]["state"],
        "favorite_color": parsed["favorite_color"],
        "tags": parsed["tags"],
        "address": parsed["address"],
    }
