"""Reading the nested location of an API record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object_text(text: Column) -> Column:
    """The JSON object text held by ``text``, whether it is the object itself or the object
    encoded once more as a JSON string. Wrapping the value as a member of an object lets one
    JSON path read both forms: an object comes back as its text, a string comes back decoded."""
    return F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$.v")


def single_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding spaces allowed): it has object
    keys, and wrapped as ``[text]`` it parses as an array of one element, which rules out trailing
    text and several objects in a row."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.json_object_keys(text).isNotNull() & (F.coalesce(F.size(wrapped), F.lit(0)) == 1)
