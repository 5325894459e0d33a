"""Column expressions for the log format: sections contain fields, and fields contain subfields, all zero-indexed."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, get, split, when

# Log format delimiters, from outermost to innermost.
SECTION_DELIMITER = "\x03"
FIELD_DELIMITER = "\x01"
SUBFIELD_DELIMITER = "\x02"


def split_parts(text: Column | str, delimiter: str) -> Column:
    """Split a string on a delimiter, preserving empty parts, including trailing ones."""
    return split(text, delimiter, -1)


def get_part(text: Column | str, delimiter: str, index: int) -> Column:
    """Return the part of a delimited string at ``index``, or null if the index is out of range."""
    return get(split_parts(text, delimiter), index)


def get_subfield(fields: Column | str, field_index: int, subfield_index: int) -> Column:
    """Return a subfield of a record that is already split into fields, or null if it is missing."""
    return get_part(get(fields, field_index), SUBFIELD_DELIMITER, subfield_index)


def parse_digits(text: Column, min_digits: int, max_digits: int) -> Column:
    """Parse ``min_digits`` to ``max_digits`` ASCII digits as a bigint. Return null for any other input."""
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("bigint")
    )


def append_section(line: Column | str, section: Column | str) -> Column:
    """Append a section to a line, leaving the line unchanged if the section is null."""
    return concat_ws(SECTION_DELIMITER, line, section)
