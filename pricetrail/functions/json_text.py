"""Expressions for JSON string columns, which may contain truncated or malformed JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader and writer options that keep timestamps in UTC with microsecond precision.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON object. Unquoted NaN and Infinity count as numbers.

    `from_json` ignores trailing content after the first value. To detect it, wrap the text in an array
    and append a sentinel, which parses as the second and last element only if the text is one complete value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end of text":true}]'))
    elements = F.from_json(
        wrapped, "array<struct<`end of text` boolean>>", _STRICT_JSON_OPTIONS
    )
    sentinel_flags = elements["end of text"]
    starts_with_brace = F.substring_index(text, "{", 1).rlike(r"\A\s*\z")
    return sentinel_flags.eqNullSafe(F.lit([None, True])) & starts_with_brace


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a single JSON object, returning null for any other input. Fields of the wrong type become null."""
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def extract_json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Return null otherwise, including for a quoted "NaN"."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def extract_string_field(text: Column, name: str) -> Column:
    """Return the field `name` of a JSON object if it is a string, otherwise an empty string.

    Flat objects that start with this field and contain no escapes take a regex fast path,
    which avoids the cost of creating a JSON parser for every short string.
    """
    unescaped = r'[^"\\\x00-\x1f]*+'
    flat_pattern = rf'\A\{{"{name}": ?("{unescaped}"|null)(?:, ?"(?!{name}"){unescaped}": ?(?:"{unescaped}"|null))*+\}}\z'
    parsed = F.transform(
        F.array(parse_json_object(text, f"`{name}` variant")[name]),
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ).otherwise(""),
    )[0]
    matched = F.nullif(F.regexp_extract(text, flat_pattern, 1), F.lit(""))
    return F.coalesce(F.split_part(matched, F.lit('"'), F.lit(2)), parsed)


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS}
    )
