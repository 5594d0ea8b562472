"""Expressions over JSON documents held as ``map<string, variant>``.

A document is parsed once into a map from top-level key to a variant value.  The
map keeps "absent" (no key) apart from "null" (a key holding a JSON null), which
the document queries depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC_TYPE = "map<string,variant>"


def parse(doc: Column) -> Column:
    """Parse a JSON object into ``map<string, variant>``; null unless the text is one object.

    White space around the object is fine.  The JSON reader stops after the first
    object, so the text is read as the only element of an array: text after the
    object, or a second one, then breaks the array or makes it longer.
    """
    trimmed = F.regexp_replace(doc, r"^\s+|\s+$", "")
    whole = trimmed.startswith("{") & trimmed.endswith("}")
    elements = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), f"array<{DOC_TYPE}>",
                           {"allowSingleQuotes": "false"})
    return F.when(whole & (F.size(elements) == 1), elements[0])


def object_keys(v: Column) -> Column:
    """Keys of a variant object (null for other values)."""
    return F.map_keys(F.try_variant_get(v, "$", DOC_TYPE))


def kind(v: Column) -> Column:
    """Python-style type name of a variant value.

    'int' for JSON integers, 'float' for numbers written with a fraction or an
    exponent, 'str', 'bool', 'list', 'ObjectId' for {"$oid": ...}, 'datetime' for
    {"$date": ...}, 'dict' for other objects and 'null' for JSON null.  The variant
    reader keeps integers that fit 64 bits as BIGINT; a scale-0 decimal that fits
    them was therefore written with a fraction such as ``89.0``.
    """
    s = F.schema_of_variant(v)
    precision = F.regexp_extract(s, r"^DECIMAL\((\d+),", 1)
    keys = object_keys(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "VOID", "null")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
            .when(s.rlike(r"^DECIMAL\(\d+,0\)$") & (precision.cast("int") > 18), "int")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "float")
            .when(s == "STRING", "str")
            .when(s == "BOOLEAN", "bool")
            .when(s.startswith("ARRAY"), "list")
            .when(s.startswith("OBJECT") & (F.size(keys) == 1) & (keys[0] == "$oid"), "ObjectId")
            .when(s.startswith("OBJECT") & (F.size(keys) == 1) & (keys[0] == "$date"), "datetime")
            .when(s.startswith("OBJECT"), "dict")
            .otherwise(F.lower(s)))


def field(m: Column, key: str) -> Column:
    """The variant under a top-level key (null when absent)."""
    return F.element_at(m, F.lit(key))


def as_string(v: Column) -> Column:
    """The text of a JSON string value; null for every other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """A JSON number as double; null for text, booleans and everything else."""
    k = kind(v)
    return F.when(k.isin("int", "float"), F.variant_get(v, "$", "double"))


def object_id(v: Column) -> Column:
    """The hex text of {"$oid": hex}; null for any other value."""
    hex_text = F.try_variant_get(v, '$["$oid"]', "string")
    return F.when((F.schema_of_variant(v) == "OBJECT<`$oid`: STRING>") & hex_text.rlike("^[0-9a-fA-F]+$"),
                  hex_text)


def contains_text(v: Column, text: str) -> Column:
    """Equality on an array-or-scalar field: an array with an element equal to
    ``text``, or the string ``text`` itself."""
    elements = F.try_variant_get(v, "$", "array<variant>")
    in_array = F.exists(elements, lambda e: as_string(e) == F.lit(text))
    return F.coalesce(F.when(F.schema_of_variant(v).startswith("ARRAY"), in_array)
                      .otherwise(as_string(v) == F.lit(text)), F.lit(False))


OID_TEXT_RE = r'\{\s*"\$oid"\s*:\s*"([0-9a-fA-F]+)"\s*\}'


def normalize_ids_text(doc: Column) -> Column:
    """Rewrite every ``{"$oid": hex}`` object in JSON text as the string ``"hex"``.

    Inside a JSON string a double quote is always escaped, so the pattern can only
    match real objects, at any depth and inside arrays.
    """
    return F.regexp_replace(doc, OID_TEXT_RE, '"$1"')
