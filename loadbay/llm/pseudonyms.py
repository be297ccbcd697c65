"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Candidates are detected by regex and validated by check digits, range checks or date parsing. A
keyed Feistel permutation maps each one to another valid value in the same format. Equal values
get the same pseudonym across documents and runs, regardless of punctuation, and distinct values
never collide. No lookup table or shuffle is required.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadbay.llm.arrays import as_list
from loadbay.llm.feistel import permute
from loadbay.llm.tables import rename_columns_by_position
from loadbay.llm.tasks import Columns, map_texts

_ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_HEX_ALPHABETS = (digits, "abcdef")
_BLOCK_CHARACTERS = 64
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_GROUPS_BY_LENGTH = {
    length: range(16 ** (length - 1), 16**length) for length in range(1, 5)
}


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return "".join(next(digit_iter) if char in digits else char for char in template)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _permute_characters(
    secret: bytes, tweak: str, value: str, alphabets: tuple = _ALPHABETS
) -> str:
    """Map digits to digits and letters to letters, preserving case and all other characters."""
    result = list(value)
    permutable_chars = [
        (i, char.lower(), alphabet)
        for i, char in enumerate(value)
        for alphabet in alphabets
        if char.lower() in alphabet
    ]
    for block_start in range(0, len(permutable_chars), _BLOCK_CHARACTERS):
        positions, symbols, domains = zip(
            *permutable_chars[block_start : block_start + _BLOCK_CHARACTERS]
        )
        for i, symbol in zip(
            positions, permute(secret, f"{block_start}:{tweak}", symbols, domains)
        ):
            result[i] = symbol.upper() if value[i].isupper() else symbol
    return "".join(result)


def _luhn_sum(number: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _pseudonymize_long_number(secret: bytes, found: re.Match) -> str:
    """Permute a number, preserving its first digit and Luhn sum so card validity is unchanged."""
    number = _extract_digits(found[0])
    payload = number[0] + _permute_characters(
        secret, f"number:{number[0]}:{_luhn_sum(number)}", number[1:-1]
    )
    return _replace_digits(
        found[0], f"{payload}{(_luhn_sum(number) - _luhn_sum(payload + '0')) % 10}"
    )


def _pseudonymize_card(secret: bytes, found: re.Match) -> str | None:
    return (
        _pseudonymize_long_number(secret, found)
        if _luhn_sum(_extract_digits(found[0])) == 0
        else None
    )


def _pseudonymize_iban(secret: bytes, found: re.Match) -> str | None:
    def compute_check_digits(account: str) -> str:
        numeric = "".join(
            str(int(c, 36)) for c in account.replace(" ", "") + found["country"]
        )
        return f"{98 - int(numeric) * 100 % 97:02}"

    # The regex may also capture uppercase words after the number, such as "BIC".
    account = found["account"]
    while len(account) >= 11 and compute_check_digits(account) != found["check"]:
        account = account.rpartition(" ")[0]
    if len(account) < 11:
        return None
    permuted = _permute_characters(secret, f"iban:{found['country']}", account)
    return (
        found["country"]
        + compute_check_digits(permuted)
        + permuted
        + found["account"][len(account) :]
    )


def _pseudonymize_ssn(secret: bytes, found: re.Match) -> str | None:
    fields = [int(part) for part in found[0].split("-")]
    if not all(field in allowed for field, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permute(secret, "ssn", fields, _SSN_FIELDS))


def _pseudonymize_ipv4(secret: bytes, found: re.Match) -> str | None:
    parts = found[0].split(".")
    octets = [int(part) for part in parts]
    domains = [_OCTETS_BY_LENGTH[len(p)] for p in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, domains)):
        return None
    return ".".join(map(str, permute(secret, "ip", octets, domains)))


def _pseudonymize_ipv6(secret: bytes, found: re.Match) -> str | None:
    """Permute an IPv6 address.

    The first group and all leading zeros are preserved, so equivalent notations map consistently.
    """
    try:
        IPv6Address(found[0])
    except ValueError:
        return None
    groups = found[0].split(":")
    positions = [i for i, group in enumerate(groups) if i > 0 and group.lstrip("0")]
    if not positions:
        return None
    numbers = [int(groups[i], 16) for i in positions]
    domains = [_GROUPS_BY_LENGTH[len(groups[i].lstrip("0"))] for i in positions]
    for i, number in zip(positions, permute(secret, "ipv6", numbers, domains)):
        groups[i] = f"{number:0{len(groups[i])}{'X' if found[0].isupper() else 'x'}}"
    return ":".join(groups)


def _pseudonymize_phone(secret: bytes, found: re.Match) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    number = _extract_digits(found[0])
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = max(len(number) - 10, found[0].startswith("+"))
    return _replace_digits(
        found[0],
        number[:prefix_len] + _permute_characters(secret, "phone", number[prefix_len:]),
    )


def _pseudonymize_email(secret: bytes, found: re.Match) -> str:
    local_part, domain = found[0].split("@")
    return (
        f"{_permute_characters(secret, f'email:{domain.lower()}', local_part)}@{domain}"
    )


def _pseudonymize_credential(secret: bytes, found: re.Match) -> str:
    alphabets = (
        _HEX_ALPHABETS if re.fullmatch("[0-9a-fA-F]+", found["value"]) else _ALPHABETS
    )
    return found["label"] + _permute_characters(
        secret, "credential", found["value"], alphabets
    )


def _permute_date(secret: bytes, original: date) -> date:
    """Permute a date, using cycle walking so days after the 12th map only to each other.

    Only these dates have an unambiguous day/month order, which their pseudonyms must preserve.
    """
    permuted = original
    while True:
        permuted = date.fromordinal(
            *permute(secret, "date", [permuted.toordinal()], [_DAYS])
        )
        if (permuted.day > len(_MONTHS)) == (original.day > len(_MONTHS)):
            return permuted


def _pseudonymize_date(secret: bytes, found: re.Match) -> str | None:
    has_month_name = found["month"] in _MONTHS
    month = _MONTHS.index(found["month"]) + 1 if has_month_name else int(found["month"])
    try:
        permuted = _permute_date(
            secret, date(int(found["year"]), month, int(found["day"]))
        )
    except ValueError:
        return None
    result = found[0]
    for part in sorted(("year", "month", "day"), key=found.start, reverse=True):
        value = getattr(permuted, part)
        width = len(found[part])
        text = (
            _MONTHS[value - 1]
            if has_month_name and part == "month"
            else f"{value:0{width}}"
        )
        start, end = (position - found.start() for position in found.span(part))
        result = result[:start] + text + result[end:]
    return result


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_LONG_NUMBER = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
# Global, unique local and link-local addresses. Other prefixes are more likely words or times.
_IPV6 = (
    r"(?i:(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})"
)
# Each entry is (kind, regex, function that validates and pseudonymizes a match). If several formats
# match at the same position, the first valid one is used.
_PII_FORMATS: tuple[tuple[str, str, Callable[[bytes, re.Match], str | None]], ...] = (
    (
        "email",
        r"(?u:\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _pseudonymize_email,
    ),
    (
        "credential",
        r"(?P<label>A[KS]IA)(?P<value>[0-9A-Z]{16})",
        _pseudonymize_credential,
    ),
    (
        "credential",
        r"(?P<label>(?i:(?:api)?key|token|secret|password)[\"']? ?[:=] ?[\"']?)"
        r"(?!A[KS]IA[0-9A-Z]{16}\b)(?P<value>[\w/+-]{16,})",
        _pseudonymize_credential,
    ),
    (
        "iban",
        r"(?P<country>[A-Z]{2})(?P<check>\d\d)(?P<account>(?: ?[A-Z\d]){11,30})",
        _pseudonymize_iban,
    ),
    ("card", _LONG_NUMBER, _pseudonymize_card),
    ("account_number", r"\d{16,19}|\d{4}(?:-\d{4}){3}", _pseudonymize_long_number),
    ("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    ("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    ("ip_address", _IPV6, _pseudonymize_ipv6),
    (
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    ("phone", r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d", _pseudonymize_phone),
    ("date", f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}(?:T\\d\\d)?", _pseudonymize_date),
    ("date", f"{_MONTH}/{_DAY}/{_YEAR}", _pseudonymize_date),
    ("date", f"{_DAY}[-./]{_MONTH}[-./]{_YEAR}", _pseudonymize_date),
    ("date", f"{_MONTH}-{_DAY}-{_YEAR}", _pseudonymize_date),
    ("date", f"{_MONTH_NAME} {_DAY}, {_YEAR}", _pseudonymize_date),
    ("date", f"{_DAY} {_MONTH_NAME} {_YEAR}", _pseudonymize_date),
)
PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PII_FORMATS))


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a word or a longer dotted number."""
    return re.compile(
        rf"(?<![A-Za-z\d])(?!(?<=\d\.)\d)(?:{pattern})(?![A-Za-z\d]|\.\d)", re.ASCII
    )


_MATCHERS = [
    (kind, _compile_with_boundaries(pattern), replace)
    for kind, pattern, replace in _PII_FORMATS
]
_ANY_PII_PATTERN = _compile_with_boundaries(
    re.sub(r"\?P<\w+>", "?:", "|".join(f[1] for f in _PII_FORMATS))
)
# Every PII format contains at least one of these characters.
_PII_PREFILTER_PATTERN = "[0-9@=:]"


def pseudonymize(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``pii`` column with their spans.

    ``pii`` lists the ``kind`` (see :data:`PII_KINDS`), ``start`` and ``end`` of each pseudonym, as
    code point offsets into the output text. Punctuation, case, email domains and country codes are
    preserved. Dates from 1900 to 2099 are supported; ambiguous dates are parsed month-first if
    slash-separated and day-first otherwise. Names are not detected. Anyone with ``secret`` can
    reverse the pseudonymization.

    Null and empty texts are unchanged and get an empty list. Duplicate rows are preserved and
    produce identical output. Other columns pass through, but an existing ``pii`` is replaced.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    docs = docs.drop("pii")
    renamed = rename_columns_by_position(docs)
    pseudonymized = map_texts(
        renamed,
        partial(_pseudonymize_slice, secret),
        "text string, pii array<struct<kind: string, start: long, end: long>>",
        keep=[name for name in renamed.columns if name != "text"],
    )
    return pseudonymized.select(*renamed.columns, "pii").toDF(*docs.columns, "pii")


def _pseudonymize_slice(secret: bytes, batch: pa.RecordBatch) -> Columns:
    texts = as_list(batch["text"])
    spans = [[]] * len(batch)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(batch["text"], _PII_PREFILTER_PATTERN)
    ).to_pylist():
        texts[row_idx], spans[row_idx] = _pseudonymize_text(secret, texts[row_idx])
    return {"text": texts, "pii": spans}


def _pseudonymize_text(
    secret: bytes, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_pos = 0
    while candidate := _ANY_PII_PATTERN.search(text, search_pos):
        search_pos = candidate.start() + 1
        for kind, matcher, replace in _MATCHERS:
            found = matcher.match(text, candidate.start())
            if found and (pseudonym := replace(secret, found)):
                start = output_pos + found.start() - input_pos
                output_pos = start + len(pseudonym)
                parts += text[input_pos : found.start()], pseudonym
                spans.append((kind, start, output_pos))
                input_pos = search_pos = found.end()
                break
    return "".join(parts) + text[input_pos:], spans
