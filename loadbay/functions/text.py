"""Cleaning and splitting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    when,
)

# Unicode category C: control, format, private-use and unassigned characters.
NON_PRINTABLE = r"\p{C}"
# Characters trimmed by the JVM and the CSV writer: the space and all lower code points.
PADDING = r"[\x00-\x20]"
_PADDING_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))


def without_nonprintable(text: Column, keep: str = "") -> Column:
    """Remove non-printable characters, except those listed in ``keep``."""
    allowed_chars = "".join(f"\\x{{{ord(character):x}}}" for character in keep)
    pattern = (
        f"[{NON_PRINTABLE}&&[^{allowed_chars}]]" if allowed_chars else NON_PRINTABLE
    )
    return regexp_replace(text, pattern + "+", "")


def nonprintable_characters(text: Column) -> Column:
    """Extract every non-printable character in the text into an array."""
    return regexp_extract_all(text, lit(NON_PRINTABLE), 0)


def guarded_null_text(text: Column) -> Column:
    """Escape the literal string ``null`` by appending a space. Other values are unchanged."""
    return when(text == "null", "null ").otherwise(text)


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020."""
    return btrim(text, lit(_PADDING_CHARACTERS))


def is_padded(text: Column) -> Column:
    """Check whether the text has padding that :func:`strip_padding` would remove."""
    return concat(substring(text, 1, 1), substring(text, -1, 1)).rlike(PADDING)


def is_blank(text: Column) -> Column:
    """Check whether the text contains no characters above U+0020."""
    # The comparison rules out most strings by their first byte, and is far cheaper than the regex.
    return (text < "!") & text.rlike(rf"^{PADDING}*+\z")


def full_name(*parts: Column) -> Column:
    """Join the stripped parts, even empty ones, with spaces. Return null if any part is null."""
    first, *rest = (strip_padding(part) for part in parts)
    return concat(first, *(concat(lit(" "), part) for part in rest))


def split_lines(text: Column) -> Column:
    """Split the text into an array of lines, returning null if there are none.

    Lines end at LF, CRLF or CR. A trailing line break does not add an empty line.
    """
    line_feed = lit("\n")
    normalized = replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)
    ends_with_newline = text.endswith("\n") | text.endswith("\r")
    body = when(ends_with_newline, left(normalized, length(normalized) - 1)).when(
        text != "", normalized
    )
    return split(body, "\n")


def words_of(line: Column) -> Column:
    """Split a line on spaces into an array of words, returning null for a line of only spaces.

    Trailing empty tokens are dropped. Other empty tokens count as words, and an empty line
    yields one empty word.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " "))
