"""Text cleaning, tokenization and parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

# Patterns removed from a post, in this order: handles, a leading retweet marker, URLs.
POST_NOISE_PATTERNS = ("@[A-Za-z0-9_:]+", "^[RT]+", "https?://[A-Za-z0-9./]+")


def clean_post(text: Column | str) -> Column:
    """Strip noise and return the words of 3+ ASCII letters, lowercased and space-separated."""
    for pattern in POST_NOISE_PATTERNS:
        text = regexp_replace(text, pattern, "")
    return lower(array_join(regexp_extract_all(text, lit("[A-Za-z]{3,}"), 0), " "))


def words(text: Column | str) -> Column:
    """Split text into words on spaces. Empty text gives an empty array."""
    return array_remove(split(text, " "), "")


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def count_distinct_digits(text: Column | str) -> Column:
    return size(array_distinct(regexp_extract_all(text, lit("[0-9]"), 0)))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` characters without truncating longer values."""
    text = number.cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` from exactly one well-formed JSON object. Return null for other input.

    Spark's parser stops after the first value. Wrapping the text forces it to keep reading, so
    truncated objects and trailing garbage fail before reaching the closing marker.
    """
    wrapped = from_json(
        concat(lit('{"found":['), text, lit('],"closed":true}')),
        f"found array<struct<{fields}>>, closed boolean, _corrupt_record string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def extract_single_object(parsed):
        is_valid = parsed["closed"] & parsed["_corrupt_record"].isNull()
        return when(is_valid & (size(parsed["found"]) == 1), get(parsed["found"], 0))

    return get(transform(array(wrapped), extract_single_object), 0)
