"""Parsing for CSV records whose field count isn't known in advance.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting, which makes
it unsuitable for validating each record against its own file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f',("{_QUOTED_TEXT_PATTERN}"?[^,]*+|[^,]*+)'
_VALID_QUOTING_PATTERN = rf'\A(?:,(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+))*+\z'


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_valid_quoting(record: Column) -> Column:
    """Return true if every quoted field ends with its closing quote."""
    return ~record.contains('"') | F.concat(F.lit(","), record).rlike(
        _VALID_QUOTING_PATTERN
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
