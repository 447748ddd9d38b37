"""Strict reading of JSON text.

Spark's JSON functions stop after the first value and ignore what follows. Here
the text becomes the first item of a list that ends with a hash of the text:
only when the text is exactly one JSON value is that hash the second item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Quotes and numbers that JSON doesn't know are errors.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: Column) -> Column:
    """The text's value as a variant, or null unless it is one JSON value."""
    mark = F.xxhash64(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(items, "$[1]", "bigint") == mark, F.try_variant_get(items, "$[0]", "variant"))


def json_members(text: Column) -> Column:
    """The members of a JSON object as ``map<string,string>``, or null unless
    the text is one JSON object. A repeated name keeps its last value."""
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"mark":"'), mark, F.lit('"}]')), "array<map<string,string>>", _STRICT)
    members = F.map_entries(F.get(items, F.lit(0)))

    def last(name: Column) -> Column:
        return F.element_at(F.filter(members, lambda m: m["key"] == name), -1)["value"]

    names = F.array_distinct(F.transform(members, lambda m: m["key"]))
    return F.when(F.try_element_at(F.get(items, F.lit(1)), F.lit("mark")) == mark, F.map_from_arrays(names, F.transform(names, last)))
