"""Helpers for the JSON-encoded properties of graph nodes, graph edges and request bodies."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, or_default

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Capture everything up to the next number outside a string literal, then the number itself.
_BEFORE_NUMBER_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER_PATTERN = (
    rf"\G({_BEFORE_NUMBER_PATTERN})({_NUMBER_PATTERN})(?=\s*+[,}}\]])"
)


def json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a string map, returning null if malformed or not an object.

    Numbers are quoted first, because Spark would parse them as doubles and turn 12500000.50 into
    '1.25000005E7'. The text is parsed as the first element of a two-element array to reject
    trailing content after the closing brace, which Spark would otherwise ignore.
    """
    quoted_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped_json = F.concat(F.lit("["), quoted_json, F.lit(",{}]"))
    parsed_array = F.from_json(
        wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS
    )
    validated_array = F.get(
        F.filter(F.array(parsed_array), lambda values: F.size(values) == 2), 0
    )
    return F.get(validated_array, 0)


def with_props(df: DataFrame, text: ColumnOrName = "props_json") -> DataFrame:
    """Parse `text` with `json_object` and add the result as the `props` column.

    Exploding a single-element array acts as an optimizer barrier. Without it, Spark would inline
    the parsing into every downstream property filter and parse each value several times.
    """
    return df.withColumn("props", F.explode(F.array(json_object(text))))


def parse_nested_object(text: Column) -> Column:
    """Parse an object nested in a `json_object` result into a string map."""
    return F.from_json(text, "map<string,string>")


def parse_nested_array(text: Column) -> Column:
    """Parse an array nested in a `json_object` result into an array of JSON strings."""
    return F.from_json(text, "array<string>")


def to_properties_json(**properties: ColumnOrName) -> Column:
    """Serialize properties to JSON, omitting nulls and writing dates in ISO format."""
    struct_args = [
        arg for name, value in properties.items() for arg in (F.lit(name), value)
    ]
    return F.to_json(F.named_struct(*struct_args), {"ignoreNullFields": "true"})


def patch_properties(
    stored_json: Column, patch_json: Column, erase: Sequence[str] = ()
) -> Column:
    """Remove the `erase` properties from `stored_json`, then merge in `patch_json`.

    Other properties keep their values and JSON types. Stored numbers are round-tripped as tagged
    strings to preserve their formatting. Malformed stored JSON is treated as an empty object.
    """
    valid_json = or_default(
        F.when(json_object(stored_json).isNotNull(), stored_json), "{}"
    )
    tag = uuid.uuid4().hex
    tagged_json = F.regexp_replace(valid_json, _NEXT_NUMBER_PATTERN, f'$1"{tag}$2"')
    old_props = F.from_json(tagged_json, "map<string,variant>")
    if erase:
        old_props = F.map_filter(old_props, lambda key, _: ~key.isin(*erase))
    new_props = F.from_json(patch_json, "map<string,variant>")
    merged_props = F.map_zip_with(
        old_props, new_props, lambda _, old, new: F.coalesce(new, old)
    )
    return F.regexp_replace(F.to_json(merged_props), f'"{tag}([^"]*)"', "$1")
