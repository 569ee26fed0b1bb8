"""String helpers for normalizing codes and extracting document references from descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
DOCUMENT_PATTERN = "DOC-[0-9]+-[0-9]+"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text so that classifications compare consistently."""
    return F.upper(trim_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Return true for empty or whitespace-only strings, and null for null input."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def extract_document_refs(description: Column | str) -> Column:
    """Extract all document references in order of appearance."""
    return F.regexp_extract_all(description, F.lit(DOCUMENT_PATTERN), 0)


def extract_first_document_ref(description: Column | str) -> Column:
    """Extract the first document reference, or null if there is none."""
    return F.regexp_substr(description, F.lit(DOCUMENT_PATTERN))


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters, ignoring document references."""
    cleaned_text = F.regexp_replace(F.lower(text), f"(?i){DOCUMENT_PATTERN}", " ")
    return F.regexp_extract_all(cleaned_text, F.lit(r"[\p{L}\p{M}]+"), 0)
