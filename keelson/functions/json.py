"""JSON column expressions.

Values are parsed once into a VARIANT with ``try_parse_json`` (null for invalid JSON),
which keeps the distinction between a missing key and a JSON ``null`` and records the
JSON type of every value.  Typed extraction returns null when the JSON type is not the
requested one, instead of coercing ``"7"`` into 7 or ``12`` into ``"12"``.

Object images whose key order matters are read with ``from_json`` into
``map<string,string>``, which keeps the order of the text; a VARIANT sorts its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_TEXT = r"^-?[0-9]+$"

# JSON type names reported by path_type, by the VARIANT type of the value.
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null when the text is null or not valid JSON.

    Text after the value makes it invalid, and so does an object with a repeated key.  The
    parser stops at the end of a value, so the text is parsed as the only element of an array;
    where it has a closing bracket of its own, it must also be valid as a member of an object.
    """
    def only(v: Column) -> Column:
        closed = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
        return F.when(F.try_variant_get(v, "$[1]", "variant").isNull() & closed, F.try_variant_get(v, "$[0]", "variant"))

    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))), only)[0]


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the path is missing, variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def has_path(v: Column, path: str) -> Column:
    """True when the path exists, whether its value is JSON null or not."""
    return node(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(node(v, path)), F.lit(False))


def variant_type(v: Column) -> Column:
    """Spark's type name of a VARIANT value, e.g. BIGINT, STRING, OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null or other values)."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def get_string(v: Column, path: str) -> Column:
    """Text at ``path`` when it is a JSON string, else null."""
    n = node(v, path)
    return F.when(variant_type(n) == "STRING", F.try_variant_get(n, "$", "string"))


def get_long(v: Column, path: str) -> Column:
    """64-bit integer at ``path`` when it is a JSON integer in range, else null."""
    n = node(v, path)
    return F.when(variant_type(n).isin(*_INT_TYPES), F.try_variant_get(n, "$", "bigint"))


def get_int(v: Column, path: str) -> Column:
    """32-bit integer at ``path`` when it is a JSON integer in range, else null."""
    n = node(v, path)
    return F.when(variant_type(n).isin(*_INT_TYPES), F.try_variant_get(n, "$", "int"))


def get_long_lenient(v: Column, path: str) -> Column:
    """Integer from a JSON integer or from a text holding a decimal integer, else null."""
    n = node(v, path)
    t = variant_type(n)
    text = F.try_variant_get(n, "$", "string")
    return (F.when(t.isin(*_INT_TYPES), F.try_variant_get(n, "$", "bigint"))
            .when((t == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")))


def get_int_lenient(v: Column, path: str) -> Column:
    n = node(v, path)
    t = variant_type(n)
    text = F.try_variant_get(n, "$", "string")
    return (F.when(t.isin(*_INT_TYPES), F.try_variant_get(n, "$", "int"))
            .when((t == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("int")))


def get_bool(v: Column, path: str) -> Column:
    n = node(v, path)
    return F.when(variant_type(n) == "BOOLEAN", F.try_variant_get(n, "$", "boolean"))


def text_map(text: Column) -> Column:
    """A JSON object text as ``map<string,string>`` in the order of the text.

    Numbers come out in decimal, strings unescaped, nested values as JSON text and JSON
    null as null.  Null for anything that is not an object.
    """
    return F.from_json(text, "map<string,string>")


def integer_text_to_long(text: Column) -> Column:
    """A decimal integer text as a bigint, null for anything else."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
