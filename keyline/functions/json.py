"""Typed field access on JSON values, with exact, case-sensitive field names.

Values are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps each JSON value's own type, so a field can be accepted only when it holds
the expected JSON type, instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for null or malformed text.

    Where an object names a field twice, the last one counts.  Spark's parser stops after the
    first value and ignores what follows it.  So the text is parsed as the first item of an
    array whose second is the text's own hash: anything after the value would shift or break that item.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")))
    whole = F.try_variant_get(sealed, "$[1]", "string") == seal
    return F.coalesce(F.when(whole, F.try_variant_get(sealed, "$[0]", "variant")), F.try_parse_json(_without_repeats(text, seal)))


#: Strict JSON, as ``try_parse_json`` reads it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _without_repeats(text: Column, seal: Column) -> Column:
    """An object's text with the last field of each name only; null for other text.

    ``try_parse_json`` refuses repeated names, so the text is read as a map here, which takes them.
    """
    sealed = F.concat(F.lit("["), text, F.lit(',{"'), seal, F.lit('":0}]'))
    items = F.from_json(sealed, "array<map<string, variant>>", _STRICT)
    whole = (F.size(items) == 2) & (F.get(F.map_keys(F.get(items, F.lit(1))), F.lit(0)) == seal)
    fields = F.map_entries(F.get(items, F.lit(0)))
    names = F.transform(fields, lambda field: field["key"])
    last = F.filter(fields, lambda field, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), field["key"]))
    return F.when(whole, F.to_json(F.map_from_entries(last)))


def is_object(v: Column, text: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and is a JSON object.

    Valid JSON whose first non-blank character is '{' is an object, so a
    prefix test on the text decides it without walking the parsed value.
    """
    return F.coalesce(v.isNotNull() & text.rlike("^[ \\t\\n\\r]*[{]"), F.lit(False))


def with_parsed(rows: DataFrame, text: Column) -> DataFrame:
    """Adds ``_v``, the parsed ``text``, and ``_obj``, whether it is a JSON object; each text is parsed once.

    Spark moves filters on fields below a plain column, and parses again there for each mention
    of a field.  It doesn't move them below an array's items.
    """
    once = rows.withColumn("_t", text).select("*", F.explode(F.array(parse(F.col("_t")))).alias("_v"))
    return once.withColumn("_obj", is_object(F.col("_v"), F.col("_t"))).drop("_t")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _path(name: str) -> str:
    return f"$.{name}"


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, _path(name), "string"))


def boolean_field(v: Column, name: str) -> Column:
    """The field when it is a JSON boolean, else null."""
    return F.when(_field_type(v, name) == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean"))


def long_field(v: Column, name: str, quoted: bool = False) -> Column:
    """The field when it is a JSON integer that fits a long, else null.

    With ``quoted`` a JSON string holding a plain integer is read as that number.
    """
    t = _field_type(v, name)
    out = F.when(t.isin(_INTEGRAL), F.try_variant_get(v, _path(name), "bigint"))
    if quoted:
        s = F.try_variant_get(v, _path(name), "string")
        out = out.when((t == "STRING") & s.rlike("^-?[0-9]+\\z"), F.try_variant_get(v, _path(name), "bigint"))
    return out
