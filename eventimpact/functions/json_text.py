"""Strict parsing of JSON text that may be malformed or have an unexpected schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventimpact.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def is_non_empty_object(text: ColumnOrName) -> Column:
    """Check whether the entire text is a single valid, non-empty JSON object. Never returns null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, and is valid only if the sentinel parses as the second element.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        text.isNotNull()
        & text.rlike(r'\A\s*+\{\s*+"')
        & F.get(values, 1).eqNullSafe(sentinel)
    )


def blank_string_values(text: ColumnOrName) -> Column:
    """Replace every string value in valid JSON with an empty string, preserving the keys.

    ``members`` strips the quotes from strings, so ``"2.5"`` would be mistaken for a number unless blanked first.
    """
    return F.regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of keys to string values, returning null if the input is not an object.

    Parsing one level at a time prevents a single type mismatch from nulling the whole document.
    """
    return F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
