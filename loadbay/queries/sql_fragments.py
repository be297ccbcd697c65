"""DuckDB SQL fragments shared by multiple queries."""

# Everything outside Unicode category C. DuckDB's own \p{C} omits unassigned code points.
PRINTABLE = r"\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}"
NOT_BLANK = r"regexp_matches(line, '[^\x00-\x20]')"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
NUMBER = rf"{DECIMAL}([eE][+-]?\d+)?"
HIRE_COLUMNS = "id, name, datetime, department_id, job_id"

_QUOTED = r'"(?:[^"\\]|\\.)*"'
FIELDS = rf"""list_transform(
    regexp_extract_all(line || ',', '({_QUOTED}|[^,]*),', 1),
    lambda piece: nullif(CASE WHEN regexp_full_match(piece, '{_QUOTED}')
                              THEN regexp_replace(piece[2:-2], '\\(["\\])', '\1', 'g')
                              ELSE piece END, ''))"""
_SEMICOLON_FIELDS = FIELDS.replace("|| ','", "|| ';'").replace("[^,]*),", "[^;]*);")


def remove_nonprintable(expr: str, keep: str = "") -> str:
    """Return SQL that removes non-printable characters, except those in ``keep``."""
    return f"regexp_replace({expr}, '[^{PRINTABLE}{keep}]', '', 'g')"


def escape_null_literal(expr: str) -> str:
    """Return SQL that appends a space if the string is exactly ``null``."""
    return f"CASE WHEN {expr} = 'null' THEN 'null ' ELSE {expr} END"


def strip_padding(expr: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def as_exported(expr: str) -> str:
    """Return SQL that mimics a plain CSV round trip: trim, then convert empty strings to null."""
    return f"nullif({strip_padding(expr)}, '')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def truncate_toward_epoch(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to whole seconds, toward the Unix epoch."""
    return f"make_timestamptz(epoch_us({timestamp}) - epoch_us({timestamp}) % 1000000)"


def strict_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses optionally signed digits as an integer; anything else is null."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {sql_type}) END"


def strict_timestamp(expr: str) -> str:
    """The instant, if the text is one like ``2023-04-05T06:07:08Z``."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def lenient_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that casts a user-entered number to an integer, dropping padding and decimals."""
    integer_part = rf"regexp_replace({strip_padding(expr)}, '^([+-]?)(\d*).*', '\10\2')"
    return (
        f"CASE WHEN regexp_full_match({strip_padding(expr)}, '{DECIMAL}') "
        f"THEN try_cast({integer_part} AS {sql_type}) END"
    )


def lenient_money(expr: str) -> str:
    """Return SQL that parses a user-entered number and rounds it to two decimal places."""
    rounded = f"round(try_cast({strip_padding(expr)} AS DECIMAL(38, 20)), 2)"
    return (
        f"CASE WHEN regexp_full_match({strip_padding(expr)}, '{NUMBER}') "
        f"THEN try_cast({rounded} AS DECIMAL(10, 2)) END"
    )


def explode_words(table: str, carried: str = "") -> str:
    """Return a subquery with one row per word.

    ``carried`` lists pass-through columns, each followed by a comma.
    """
    return f"""(SELECT {carried} unnest(string_split(rtrim(line, ' '), ' ')) AS word
                FROM {table} WHERE NOT regexp_full_match(line, ' +'))"""


def unpivot_columns(table: str, columns: tuple[str, ...]) -> str:
    """Return a subquery that unpivots ``columns`` into rows of ``column_name`` and ``value``."""
    selects = (
        f"SELECT '{name}' AS column_name, {name} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def validate_hires(parsed_lines: str) -> str:
    """Return a subquery deriving typed hires and a rejection ``reason`` from field list ``f``."""
    return f"""(
    SELECT *,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN id IS NULL THEN 'bad_id'
                WHEN f[3] IS NOT NULL AND datetime IS NULL THEN 'bad_datetime'
                WHEN f[4] IS NOT NULL AND department_id IS NULL THEN 'bad_department_id'
                WHEN f[5] IS NOT NULL AND job_id IS NULL THEN 'bad_job_id' END AS reason
    FROM (SELECT *, {strict_integer("f[1]")} AS id, f[2] AS name,
                 {strict_timestamp("f[3]")} AS datetime,
                 {strict_integer("f[4]")} AS department_id, {strict_integer("f[5]")} AS job_id
          FROM {parsed_lines}))"""


FULL_NAME = " || ' ' || ".join(
    strip_padding(f"name.{part}") for part in ("firstname", "middlename", "lastname")
)
GRADE_CAST_FAILED = f"(grade IS NOT NULL AND {lenient_integer('grade')} IS NULL)"
SALARY_CAST_FAILED = f"(salary IS NOT NULL AND {lenient_money('salary')} IS NULL)"

HIRE_FIELDS = f"(SELECT *, {FIELDS} AS f FROM hire_lines WHERE {NOT_BLANK})"
VALIDATED_HIRES = validate_hires(HIRE_FIELDS)
VALID_HIRES = f"(SELECT * FROM {VALIDATED_HIRES} WHERE reason IS NULL)"
REPAIRED_HIRES = validate_hires(rf"""(
SELECT line_id, line, first_reason,
       list_transform(
           if(list_count(f[6:]) = 0, f[:5], f),
           lambda field, position: nullif(
               if(position = 2, field, regexp_replace(trim(field, ' '), '(\d)\.0+$', '\1')), ''))
           AS f
FROM (SELECT line_id, line, reason AS first_reason,
             if(regexp_matches(line, '^[^,]*;'), {_SEMICOLON_FIELDS}, f) AS f
      FROM {VALIDATED_HIRES} WHERE reason IS NOT NULL))""")
