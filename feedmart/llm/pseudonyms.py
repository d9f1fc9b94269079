"""Replace personal data by keyed pseudonyms of the same format, in DataFrame functions alone.

A card number stays a valid card number and a date a real date, and equal values get equal
pseudonyms in all documents without any lookup table. Values that fail validation are left alone.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.feistel import FeistelCipher, interleave
from feedmart.llm.rows import let, with_struct_fields

# The years 1900 to 2099 have 73,049 days, which is the product of these radices.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
DAY_RADICES = [17, 4297]
# The order of a date's parts, by the mark between them.
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# Octets keep their number of digits.
OCTET_RANGES = [(0, 9), (10, 99), (100, 255)]
# Social security numbers have an area from 1 to 899 but not 666, a group and a serial number.
SSN_RADICES = [898, 99, 9999]
INVALID_SSN_AREA = 666


class PiiType(NamedTuple):
    """A kind of value. Its pattern asks for a shape only, so that it also finds the pseudonyms."""

    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and list the kind of each value in ``pii_kinds``.

    The kinds are ``email``, ``iban``, ``ipv4``, ``date``, ``ssn``, ``card`` and ``phone``. A text
    keeps its length and everything between these values. Whoever has ``key`` can undo this.

    Each text is changed alone and in full, without a shuffle, so repeated rows get equal results.
    Null and empty texts stay as they are, with no kinds. Where shapes overlap the leftmost wins,
    and at a tie the kind listed first. An empty table stays empty.
    """
    return with_struct_fields(docs, _replace_pii(F.col("text"), FeistelCipher(key)))


def pseudonymize_column(text: Column, key: str) -> Column:
    """The text that :func:`pseudonymize` gives, as a column function."""
    return _replace_pii(text, FeistelCipher(key))["text"]


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Undo :func:`pseudonymize`, given its key. All else is as described there."""
    return with_struct_fields(
        docs, _replace_pii(F.col("text"), FeistelCipher(key, inverse=True))
    )


def _permute_email(cipher: FeistelCipher, value: Column) -> Column:
    """All but the top-level domain changes."""
    name = F.regexp_replace(value, r"\.[^.]+$", "")
    return F.concat(
        cipher.characters("email", name), F.substr(value, F.length(name) + 1)
    )


def _permute_iban(cipher: FeistelCipher, value: Column) -> Column:
    """The country stays, and the check digits are computed anew."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def with_check_digits(body: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(body, country, F.lit("00")), F.lit("[^ ]"), 0
        )
        numbers = F.transform(
            symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(country, F.printf(F.lit("%02d"), 98 - remainder), body)

    permuted = let(cipher.characters("iban", account), with_check_digits)
    return F.when(with_check_digits(account) == value, permuted)


def _permute_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")

    def written(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ".")

    is_valid = (F.array_max(octets) <= 255) & (written(octets) == value)
    return F.when(is_valid, written(cipher.numbers("ipv4", octets, OCTET_RANGES)))


def _permute_date(cipher: FeistelCipher, value: Column) -> Column:
    """The day is permuted, not its spelling, so it stays linked across formats."""

    def by_format(convert: Callable[[str], Column]) -> Column:
        choices = DATE_FORMATS.items()
        return F.coalesce(
            *(F.when(value.contains(mark), convert(form)) for mark, form in choices)
        )

    def part(name: str) -> Column:
        return by_format(
            lambda form: F.substring(value, form.index(name) + 1, len(name))
        )

    def written(digits: Column) -> Column:
        day = F.date_add(
            F.lit(FIRST_DAY), (digits[0] + DAY_RADICES[0] * digits[1]).cast("int")
        )
        return by_format(lambda form: F.date_format(day.cast("timestamp_ntz"), form))

    def permuted(day: Column) -> Column:
        number = F.datediff(day, F.lit(FIRST_DAY))
        digits = F.array(number % DAY_RADICES[0], F.floor(number / DAY_RADICES[0]))
        moved = let(cipher.digits("date", digits, F.lit(DAY_RADICES)), written)
        return F.when(day.between(FIRST_DAY, LAST_DAY), moved)

    return let(
        F.concat_ws("-", part("yyyy"), part("MM"), part("dd")).try_cast("date"),
        permuted,
    )


def _permute_ssn(cipher: FeistelCipher, value: Column) -> Column:
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    is_valid = (
        area.between(1, 899) & (area != INVALID_SSN_AREA) & (group > 0) & (serial > 0)
    )
    digits = F.array(
        area - 1 - (area > INVALID_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= INVALID_SSN_AREA).cast("int")
        return F.printf(F.lit("%03d-%02d-%04d"), new_area, new[1] + 1, new[2] + 1)

    return F.when(
        is_valid, let(cipher.digits("ssn", digits, F.lit(SSN_RADICES)), written)
    )


def _permute_card(cipher: FeistelCipher, value: Column) -> Column:
    """All digits but the last are permuted, and the Luhn check digit is computed anew."""
    payload = F.left(value, F.length(value) - 1)

    def with_check_digit(body: Column) -> Column:
        digits = F.reverse(F.regexp_extract_all(body, F.lit("[0-9]"), 0)).cast(
            "array<int>"
        )
        weighed = F.transform(digits, lambda digit, place: digit * (2 - place % 2))
        luhn = F.aggregate(
            weighed, F.lit(0), lambda rest, n: rest + n - 9 * (n > 9).cast("int")
        )
        return F.concat(body, F.pmod(-luhn, F.lit(10)).cast("string"))

    permuted = let(cipher.characters("card", payload), with_check_digit)
    return F.when(with_check_digit(payload) == value, permuted)


def _permute_phone(cipher: FeistelCipher, value: Column) -> Column:
    """The last ten digits are permuted, so a number is linked with and without its country code."""
    number = F.regexp_extract(value, "(?:[0-9][^0-9]*){1,10}$", 0)
    prefix = F.left(value, F.length(value) - F.length(number))
    is_valid = F.regexp_count(value, F.lit("[0-9]")).between(8, 15)
    return F.when(is_valid, F.concat(prefix, cipher.characters("phone", number)))


PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}", _permute_email
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "ipv4": PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": PiiType(
        r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _permute_date
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "card": PiiType(
        r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}", _permute_card
    ),
    "phone": PiiType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,8}){2,5}",
        _permute_phone,
    ),
}

# A value is no part of a longer word, nor of a longer row of numbers with dots or dashes.
PII_PATTERN = (
    r"(?<![\p{L}\d])(?<!\d[.-])(?:"
    + "|".join(kind.pattern for kind in PII_TYPES.values())
    + r")(?![\p{L}\d&&[^T]]|T(?!\d\d:)|[.-]\d)"
)


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    def judged(value: Column) -> Column:
        """A value with its kind and, if it is valid, its pseudonym."""
        verdict = F
        for name, kind in PII_TYPES.items():
            new = kind.pseudonym(cipher, value).alias("new")
            found = F.struct(value.alias("old"), F.lit(name).alias("kind"), new)
            verdict = verdict.when(value.rlike(f"^(?:{kind.pattern})$"), found)
        return verdict

    def replaced(values: Column) -> Column:
        fillings = F.transform(values, lambda value: F.coalesce(value.new, value.old))
        changed = F.when(
            F.size(values) > 0, interleave(F.split(text, PII_PATTERN), fillings)
        )
        kinds = F.filter(values, lambda value: value.new.isNotNull())["kind"]
        return F.struct(changed.otherwise(text).alias("text"), kinds.alias("pii_kinds"))

    # Every kind has a digit or an at sign, and looking for those is far cheaper.
    searched = F.when(text.rlike("[0-9@]"), text).otherwise("")
    return let(
        F.transform(F.regexp_extract_all(searched, F.lit(PII_PATTERN), 0), judged),
        replaced,
    )
