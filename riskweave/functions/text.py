"""UTF-8 and base64 conversion, and normalization of customer string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def base64_text(encoded: Column) -> Column:
    """Decode base64 to a string, or null if invalid. Allows whitespace and missing padding."""
    codec = F.lit("base64")
    # Spark already ignores whitespace except after padding, so few values need the fallback.
    raw = F.coalesce(
        F.try_to_binary(encoded, codec),
        F.try_to_binary(F.regexp_replace(encoded, r"\s+", ""), codec),
    )
    return utf8_text(raw)


def to_base64(text: Column) -> Column:
    """Encode a string's UTF-8 bytes as padded base64, without line wrapping."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def normalize_email(email: Column) -> Column:
    """Lowercase an email address and trim surrounding spaces, tabs and line breaks."""
    return F.lower(F.btrim(email, F.lit(" \t\r\n")))


def phone_digits(phone: Column) -> Column:
    """Extract the ASCII digits of a phone number, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def birth_year(birth_date: Column) -> Column:
    """Extract the part of a birth date before the first dash, as an unvalidated string."""
    return F.substring_index(birth_date, "-", 1)


def parse_year(year: Column) -> Column:
    """Parse a year as an integer, returning null unless it is exactly four ASCII digits."""
    return F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int"))
