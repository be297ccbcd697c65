"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.words`."""

from loadbay.queries.sql_fragments import remove_nonprintable, explode_words

_DOCUMENT_LINES = r"""(
SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r'))
           AS line
FROM documents WHERE text <> '')"""
_CLEANED_BOOK_LINES = f"(SELECT {remove_nonprintable('line')} AS line FROM book_lines)"


def _counts(relation: str) -> str:
    return f"SELECT word, count(*) AS occurrences FROM {explode_words(relation)} GROUP BY word"


BOOK_WORD_COUNTS = _counts("book_lines")

CLEANED_WORD_COUNTS = _counts(_CLEANED_BOOK_LINES)

DOCUMENT_WORD_COUNTS = _counts(_DOCUMENT_LINES)

RANKED_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, word) AS place, * FROM ({BOOK_WORD_COUNTS})
"""

TOP_WORDS = f"SELECT * REPLACE (place::INT AS place) FROM ({RANKED_VOCABULARY}) WHERE place <= 10"

TOP_WORDS_PER_BOOK = f"""
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences
FROM {explode_words("book_lines", carried="book_id,")}
GROUP BY book_id, word
QUALIFY place <= 10
"""
