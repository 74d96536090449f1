"""JSON checks and accessors built on Spark's VARIANT type.

Parsing a message body once into a VARIANT keeps the exact JSON type of every
field (string, number, boolean, object, array, null), which plain
``from_json`` into string fields loses: it hands back the text of a number or an
object as if it were a string. Messages that are not valid JSON parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text and duplicate keys give null."""
    return F.try_parse_json(col)


def type_of(v: Column) -> Column:
    """The JSON type of a VARIANT as Spark names it: STRING, BIGINT, OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """A top-level field as a VARIANT; null when absent or when ``v`` is not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(type_of(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = type_of(v)
    return F.coalesce(
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
        | t.startswith("DECIMAL"),
        F.lit(False),
    )


def present(v: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def as_string(v: Column) -> Column:
    """String value of a JSON string field (null for every other type)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A field as text: strings as themselves, anything else as its JSON text."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def members(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for every other type."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def bind(expr: Column, fn) -> Column:
    """Evaluate ``expr`` once per row and apply ``fn`` to the result.

    Spark does not share common subexpressions inside a filter, and pushes
    filters below the projection that computes them, so a parsed JSON body
    used by several checks would be parsed once per check. Passing the value
    through a one-element array and a lambda binds it to a variable instead.
    """
    return F.element_at(F.transform(F.array(expr), fn), 1)
