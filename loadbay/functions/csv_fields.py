"""CSV field parsing that behaves the same for any line length and field count.

A field that starts with a double quote includes separators up to its closing quote, or up to the
end of the line if there is none. Its quotes and backslash escapes are removed, unless anything but
padding follows the closing quote. Any other field is read verbatim up to the next separator.

Spark's CSV parser follows the same rules, but drops a leading U+FEFF, stops at U+FFFF, and fails
the job at around 20,000 fields, which can happen when a file is missing its line breaks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace, when

from loadbay.functions.text import PADDING

_UP_TO_CLOSING_QUOTE = r'"(?:[^"\\]++|\\(?s:.)?)*+'
_CLOSING_QUOTE = rf'"{PADDING}*+\z'


def split_raw_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into an array of raw fields, preserving quotes and escapes."""
    field_pattern = f"{separator}((?:{_UP_TO_CLOSING_QUOTE})?+[^{separator}]*+)"
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern))


def unquote_field(field: Column) -> Column:
    """Remove the enclosing quotes and backslash escapes from a quoted field."""
    is_quoted = field.rlike(rf"^{_UP_TO_CLOSING_QUOTE}(?:{_CLOSING_QUOTE}|\z)")
    unquoted = regexp_replace(field, rf'^"|{_CLOSING_QUOTE}|\\(["\\])', "$1")
    return when(field.startswith('"') & is_quoted, unquoted).otherwise(field)
