"""String expressions for splitting and joining lines, fields, terms and characters."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column

_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF, CR or CRLF. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def split_fields(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields. Quotes are treated as ordinary characters."""
    return F.split(text, re.escape(separator))


def split_on_any(text: ColumnOrName, separators: str) -> Column:
    """Split on any of the separator characters, keeping empty strings."""
    # The JVM bypasses the regex engine when splitting on a single character, which is twice as fast.
    return (
        split_fields(text, separators)
        if len(separators) == 1
        else F.split(text, f"[{re.escape(separators)}]")
    )


def split_terms(text: ColumnOrName, separators: str = " \n\r") -> Column:
    """Split on any of the separator characters, dropping empty strings."""
    return F.array_remove(split_on_any(text, separators), "")


def field_at(text: ColumnOrName, separator: str, index: int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is out of range."""
    return F.get(F.split(text, re.escape(separator), index + 2), index)


def join_fields(
    fields: Iterable[ColumnOrName], separator: str, null_replacement: str = ""
) -> Column:
    """Join fields into a delimited string, writing nulls as ``null_replacement`` instead of skipping them."""
    strings = [
        F.coalesce(as_column(field).cast("string"), F.lit(null_replacement))
        for field in fields
    ]
    return F.concat_ws(separator, *strings)


def format_tuple(*fields: ColumnOrName) -> Column:
    """Format the fields as ``(a, b)``."""
    return F.concat(F.lit("("), join_fields(fields, ", "), F.lit(")"))


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count the non-overlapping occurrences of a literal substring."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("bigint")


def count_quoted_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Count the fields in a line, ignoring separators inside double quotes."""
    return count_occurrences(F.regexp_replace(line, '"[^"]*+"', ""), separator) + 1


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove all double quotes from a string."""
    return F.replace(text, F.lit('"'))


def title_stem(title: ColumnOrName) -> Column:
    """Return the part of a title before the first opening parenthesis, which usually precedes the year."""
    return F.substring_index(title, "(", 1)


def unicode_upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using full Unicode case mapping, independent of the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("binary").cast("string")


def distinct_characters(text: ColumnOrName) -> Column:
    """Return the distinct characters as a single string, sorted by code point."""
    return F.array_join(F.sort_array(F.array_distinct(F.split(text, ""))), "")


def intersect_characters(text: ColumnOrName, alphabet: str) -> Column:
    """Return the characters of ``alphabet`` that occur in the text, preserving their order in ``alphabet``."""
    text = as_column(text)
    matches = [F.when(text.contains(character), character) for character in alphabet]
    return F.when(text.isNotNull(), F.concat_ws("", *matches))


def count_lf_lines(text: ColumnOrName) -> Column:
    """Count lines, treating only LF as a line terminator."""
    text = as_column(text)
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return count_occurrences(text, "\n") + has_unterminated_line.cast("bigint")


def tail_lines(text: ColumnOrName, n: int) -> Column:
    """Return the last ``n`` lines of the text, like ``tail -n``."""
    text = as_column(text)
    return F.when(text.endswith("\n"), F.substring_index(text, "\n", -n - 1)).otherwise(
        F.substring_index(text, "\n", -n)
    )
