"""Format-preserving pseudonymization of PII, using only Spark SQL expressions and no shuffle.

Each match that passes its format's validation is parsed into an array of mixed-radix digits. A keyed Feistel network
encrypts the digits (Bellare, Rogaway and Spies, 2010), and the result is rendered in the original layout with
recomputed check digits. Pseudonyms are therefore valid and length-preserving, equal values map to the same pseudonym
across documents, distinct values never collide, and the mapping is reversible with the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import as_column
from siltline.llm.columns import let

ROUNDS = 10

_FIRST_DAY = date(1900, 1, 1)
_DATE_FIELDS = {"yyyy": F.year, "MM": F.month, "dd": F.dayofmonth}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Formats of the same ``kind`` map equal values to equal pseudonyms.

    ``pattern`` matches within a single line and tests only character classes, so it also matches every pseudonym.
    ``read`` parses a valid match into an array of ``(value, radix)``, and ``write`` renders an array of new values in
    the match's layout.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _with_token_boundaries(pattern: str) -> str:
    """Add lookarounds that exclude matches inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<!\d[.-])(?:{pattern})(?![0-9A-Za-z]|[.-]\d)"


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _parts(text, pattern).cast("array<int>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``values``."""
    segments = F.zip_with(
        F.split(text, pattern),
        values.cast("array<string>"),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(segments, "")


def _radix_digit(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _decimal_digits(
    match: Column, start: Column | int, length: Column | int = 99
) -> Column:
    return F.transform(
        F.slice(_extract_numbers(match), start, length),
        lambda digit: _radix_digit(digit, 10),
    )


def _card_format() -> PiiFormat:
    """Build the payment card format, which preserves the first digit and the Luhn remainder.

    A standard 16-digit number is replaced even if it fails the Luhn check, because a number with one typo still
    exposes the card. Its pseudonym then fails the check with the same remainder.
    """

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def checksum(card_digits: Column) -> Column:
        return (
            F.aggregate(
                F.transform(F.reverse(card_digits), luhn_term),
                F.lit(0),
                lambda acc, term: acc + term,
            )
            % 10
        )

    def is_valid(match: Column) -> Column:
        return (F.size(_extract_numbers(match)) == 16) | (
            match.rlike("^[2-6]") & (checksum(_extract_numbers(match)) == 0)
        )

    def write(match: Column, values: Column) -> Column:
        payload = F.concat(F.slice(_extract_numbers(match), 1, 1), values)
        check_digit = F.pmod(
            checksum(_extract_numbers(match)) - checksum(F.array_append(payload, 0)), 10
        )
        return _replace_matches(match, r"\d", F.array_append(payload, check_digit))

    pattern = _with_token_boundaries(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )
    return PiiFormat(
        "card",
        pattern,
        is_valid,
        lambda m: _decimal_digits(m, 2, F.size(_extract_numbers(m)) - 2),
        write,
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves letters and recomputes the check digits."""

    def checksum(iban: Column) -> Column:
        rotated = _parts(
            F.concat(F.substring(iban, 5, 99), F.substring(iban, 1, 4)), r"\w"
        )
        values = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
        )

    def write(match: Column, values: Column) -> Column:
        zeroed_iban = _replace_matches(match, r"\d", F.concat(F.lit([0, 0]), values))
        return let(
            zeroed_iban,
            lambda iban: F.overlay(
                iban, F.format_string("%02d", 98 - checksum(iban)), 3
            ),
        )

    def is_valid(match: Column) -> Column:
        return (checksum(match) == 1) & F.substring(match, 3, 2).between("02", "98")

    pattern = _with_token_boundaries(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: [A-Z]{0,3}\d[A-Z\d]{0,3}){1,6})"
    )
    return PiiFormat(
        "iban", pattern, is_valid, lambda match: _decimal_digits(match, 3), write
    )


def _phone_format() -> PiiFormat:
    """Build the phone number format, which preserves the country code.

    The country code is the delimited group of digits after a plus sign, or otherwise all but the last ten digits.
    """

    def prefix_len(match: Column) -> Column:
        code_len = F.length(F.regexp_extract(match, r"^\+(\d{1,3})\D", 1))
        return F.when(code_len > 0, code_len).otherwise(
            F.greatest(F.size(_extract_numbers(match)) - 10, F.lit(0))
        )

    patterns = (
        r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}",
        r"(?:\+\d{1,3}[ .-]|\d[.-])?\d{3}[.-]\d{3}[.-]\d{4}",
        r"\+\d(?:[ .-]?\d){7,14}",
    )
    return PiiFormat(
        "phone",
        _with_token_boundaries("|".join(patterns)),
        lambda match: F.size(_extract_numbers(match)).between(8, 15),
        lambda match: _decimal_digits(match, prefix_len(match) + 1),
        lambda m, values: _replace_matches(
            m, r"\d", F.concat(F.slice(_extract_numbers(m), 1, prefix_len(m)), values)
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the US Social Security number format: area 001 to 899 except 666, with a nonzero group and serial."""

    def read(match: Column) -> Column:
        area, group, serial = (
            _extract_numbers(match, r"\d+")[index] for index in range(3)
        )
        area_rank = area - 1 - (area > 666).cast("int")
        return F.array(
            _radix_digit(area_rank, 898),
            _radix_digit(group - 1, 99),
            _radix_digit(serial - 1, 9999),
        )

    def write(_: Column, values: Column) -> Column:
        area = values[0] + 1 + (values[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)

    def is_valid(match: Column) -> Column:
        return ~match.rlike("^(000|666|9)|-00-|0000$")

    return PiiFormat(
        "ssn", _with_token_boundaries(r"\d{3}-\d{2}-\d{4}"), is_valid, read, write
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 address format, which preserves the number of digits in each octet."""

    def min_value(octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))

    def encode_octet(octet: Column) -> Column:
        return _radix_digit(
            octet.cast("int") - min_value(octet),
            F.element_at(F.lit([10, 90, 156]), F.length(octet)),
        )

    def read(match: Column) -> Column:
        return F.transform(_parts(match, r"\d+"), encode_octet)

    def is_valid(match: Column) -> Column:
        return F.forall(
            read(match), lambda octet: octet["value"].between(0, octet["radix"] - 1)
        )

    def write(match: Column, values: Column) -> Column:
        return _replace_matches(
            match,
            r"\d+",
            F.zip_with(
                _parts(match, r"\d+"), values, lambda old, v: min_value(old) + v
            ),
        )

    return PiiFormat(
        "ip", _with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), is_valid, read, write
    )


def _parse_date(match: Column, layout: str) -> Column:
    parts = (
        F.substring(match, layout.index(field) + 1, len(field))
        for field in _DATE_FIELDS
    )
    return F.concat_ws("-", *parts).try_cast("date")


def _render_date(match: Column, layout: str, day: Column) -> Column:
    fields = sorted(_DATE_FIELDS, key=layout.index)
    parts = (
        F.lpad(_DATE_FIELDS[field](day).cast("string"), len(field), "0")
        for field in fields
    )
    return _replace_matches(match, r"\d+", F.array(*parts))


def _date_pattern(layout: str) -> str:
    pattern = re.sub("[yMd]", r"\\d", re.escape(layout))
    return rf"{_with_token_boundaries(pattern)}|(?<![\w.-]){pattern}(?=T\d\d:)"


def _to_two_radix_digits(value: Column, radices: tuple[int, int]) -> Column:
    return F.array(
        _radix_digit(value % radices[0], radices[0]),
        _radix_digit(F.floor(value / radices[0]), radices[1]),
    )


def date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, in a ``layout`` made of ``yyyy``, ``MM`` and ``dd``.

    Do not combine layouts that produce the same regex pattern.
    """
    radices = 17, 4297  # The product is 73,049, the number of days from 1900 to 2099.

    def parse_ordinal(match: Column) -> Column:
        return F.datediff(_parse_date(match, layout), F.lit(_FIRST_DAY))

    def write(match: Column, values: Column) -> Column:
        return _render_date(
            match,
            layout,
            F.date_add(F.lit(_FIRST_DAY), values[0] + values[1] * radices[0]),
        )

    def is_valid(match: Column) -> Column:
        return parse_ordinal(match).between(0, radices[0] * radices[1] - 1)

    return PiiFormat(
        "date",
        _date_pattern(layout),
        is_valid,
        lambda m: _to_two_radix_digits(parse_ordinal(m), radices),
        write,
    )


def _day_first_date_format() -> PiiFormat:
    """Build the format for ``dd/MM/yyyy`` dates with a day above 12, which cannot be parsed as month-first.

    These dates are permuted among themselves, so a pseudonym is never mistaken for a month-first date. The trade-off
    is that their pseudonyms are not consistent with those of the same date in other layouts.
    """
    layout, skip_days = "dd/MM/yyyy", 12
    radices = (
        177,
        250,
    )  # There are 44,249 such dates from 1900 to 2099. That is prime, so include one more.

    def rank(day: Column) -> Column:
        months = 12 * (F.year(day) - _FIRST_DAY.year) + F.month(day)
        return F.when(
            F.dayofmonth(day) > skip_days,
            F.datediff(day, F.lit(_FIRST_DAY)) - skip_days * months,
        )

    def parse_ordinal(match: Column) -> Column:
        return let(_parse_date(match, layout), rank)

    def write(match: Column, values: Column) -> Column:
        ordinal = values[0] + values[1] * radices[0]
        # Estimate the month count from the mean month length. It can be off by one, so try both neighbours too.
        months = F.floor(ordinal / (365.25 / 12 - skip_days)).cast("int") + 1
        candidates = F.array(
            *(
                F.date_add(F.lit(_FIRST_DAY), ordinal + skip_days * (months + i))
                for i in (-1, 0, 1)
            )
        )
        return let(
            F.filter(candidates, lambda d: rank(d) == ordinal)[0],
            lambda d: _render_date(match, layout, d),
        )

    def is_valid(match: Column) -> Column:
        return parse_ordinal(match).between(0, radices[0] * radices[1] - 1)

    def read(match: Column) -> Column:
        return _to_two_radix_digits(parse_ordinal(match), radices)

    return PiiFormat("day_first_date", _date_pattern(layout), is_valid, read, write)


def _email_format() -> PiiFormat:
    """Build the email format, which encrypts each character before the last dot within its own alphabet."""
    accented = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
    cyrillic = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
    alphabets = [
        digits,
        ascii_lowercase,
        ascii_uppercase,
        accented,
        accented.upper(),
        cyrillic,
        cyrillic.upper(),
    ]
    char_re = rf"[{''.join(alphabets)}](?=.*\.)"

    def get_alphabet(char: Column) -> Column:
        return F.filter(F.lit(alphabets), lambda alphabet: alphabet.contains(char))[0]

    def encode(char: Column) -> Column:
        return let(
            get_alphabet(char),
            lambda alphabet: _radix_digit(
                F.instr(alphabet, char) - 1, F.length(alphabet)
            ),
        )

    def write(match: Column, values: Column) -> Column:
        chars = F.zip_with(
            _parts(match, char_re),
            values,
            lambda old, v: F.substring(get_alphabet(old), v + 1, 1),
        )
        return _replace_matches(match, char_re, chars)

    alnum = r"\p{IsLatin}\p{IsCyrillic}\d"
    pattern = rf"(?<![{alnum}])[{alnum}][{alnum}._%+-]{{0,253}}+@(?:[{alnum}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
    return PiiFormat(
        "email",
        pattern,
        lambda _: F.lit(True),
        lambda m: F.transform(_parts(m, char_re), encode),
        write,
    )


DATE_FORMATS = (
    *map(date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    _day_first_date_format(),
)
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ipv4_format(),
    *DATE_FORMATS,
    _phone_format(),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    text: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
) -> DataFrame:
    """Replace PII values throughout the ``text`` column with pseudonyms, leaving all other characters unchanged.

    Rows are processed independently, so duplicates are preserved. Null text stays null. The query plan contains a
    digest that is as sensitive as the key itself, so protect query plans and event logs accordingly.
    """
    return docs.withColumn(text, _rewrite(F.col(text), key, formats, 1))


def restore(
    docs: DataFrame,
    key: str,
    text: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return docs.withColumn(text, _rewrite(F.col(text), key, formats, -1))


def detect_pii_kinds(
    text: Column | str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return the kind of each value :func:`pseudonymize` would replace, in order. Null text yields an empty array."""
    text = as_column(text)
    kinds = F.lit([fmt.kind for fmt in formats])
    lines = F.array_join(F.filter(F.split(text, "\n"), _may_contain_pii), "\n")
    detected = F.transform(
        _parts(lines, _combined_pattern(formats)),
        lambda match: F.get(kinds, _matching_format_index(match, formats)),
    )
    return F.when(_may_contain_pii(text), F.array_compact(detected)).otherwise(
        F.array()
    )


def _may_contain_pii(text: Column) -> Column:
    """Check for a digit or at sign, which every format requires, so most texts and lines can skip the full regex."""
    return text.rlike(r"[0-9@]")


def _combined_pattern(formats: Sequence[PiiFormat]) -> str:
    return "|".join(dict.fromkeys(fmt.pattern for fmt in formats))


def _matching_format_index(match: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the index of the first format for which the match is valid, or null if there is none."""
    conditions = (
        F.when(match.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(match))
        for fmt in formats
    )
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions))
    )


def _rewrite(
    text: Column, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    if not key:
        raise ValueError("the key must not be empty")
    subkeys = F.lit(
        [hashlib.sha256(f"{fmt.kind}:{key}".encode()).hexdigest() for fmt in formats]
    )

    def build_replacement(match: Column, fmt_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(fmt_index == index, build_expr(fmt))
                    for index, fmt in enumerate(formats)
                )
            )

        values = let(
            dispatch(lambda fmt: fmt.read(match)),
            lambda arr: _feistel(arr, subkeys[fmt_index], direction),
        )
        rendered = let(
            values,
            lambda new_values: dispatch(lambda fmt: fmt.write(match, new_values)),
        )
        return F.when(fmt_index.isNull(), match).otherwise(rendered)

    def replace_match(match: Column) -> Column:
        return let(
            _matching_format_index(match, formats),
            lambda fmt_index: build_replacement(match, fmt_index),
        )

    def rewrite_line(line: Column) -> Column:
        pattern = _combined_pattern(formats)
        rewritten = _replace_matches(
            line, pattern, F.transform(_parts(line, pattern), replace_match)
        )
        return F.when(_may_contain_pii(line), rewritten).otherwise(line)

    lines = F.transform(F.split(text, "\n"), rewrite_line)
    return F.when(_may_contain_pii(text), F.array_join(lines, "\n")).otherwise(text)


def _feistel(radix_digits: Column, key: Column, direction: int) -> Column:
    """Encrypt an array of ``(value, radix)``, or decrypt it if ``direction`` is -1, and return the values.

    The Feistel halves are the even and odd positions. Each round shifts one half by a keyed hash of the other.
    """
    radices = radix_digits["radix"]

    def apply_round(values: Column, round_index: Column) -> Column:
        fixed_half = F.filter(values, lambda _, index: (index + round_index) % 2 == 1)
        seed = F.concat_ws(
            ":",
            key,
            *(part.cast("string") for part in (radices, round_index, fixed_half)),
        )

        def shift_digit(value: Column, index: Column, bound_seed: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", bound_seed, index.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(value + direction * shift, radices[index]).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(value)

        return let(
            seed,
            lambda bound: F.transform(
                values, lambda value, index: shift_digit(value, index, bound)
            ),
        )

    return F.aggregate(
        F.lit(list(range(ROUNDS))[::direction]), radix_digits["value"], apply_round
    )
