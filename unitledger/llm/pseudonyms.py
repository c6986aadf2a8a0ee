"""Replace personal data by pseudonyms of the same format.

Every value is first validated (check digits, calendar, ranges) and then mapped by
a keyed permutation onto another valid value of its format: a card number becomes
a card number with a right check digit, a date another date. The permutation is a
Feistel network over the numbers below the format's size, so different values stay
different, and equal values get equal pseudonyms in all documents, whatever
separators they are written with.

What follows a number may look like a part of it, such as a security code after a card
number, so shorter readings are tried as well.

Numbers that fail validation are not personal data and stay, as does all other
text. NULL text stays NULL, and whole texts are read, whatever their length.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from calendar import monthrange
from collections.abc import Callable, Iterable
from datetime import date
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Dates of two centuries are replaced. ``LATE_DAYS`` counts the days after the 12th before each month.
FIRST_YEAR, MONTHS = 1900, 2400
LATE_DAYS = [0, *accumulate(monthrange(FIRST_YEAR + m // 12, m % 12 + 1)[1] - 12 for m in range(MONTHS))]

EMAIL = re.compile(r"(?<![\w.%+-])[A-Za-z0-9_.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
PHONE = r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5})(?!\w|-\d)"
NUMBER = re.compile(
    r"""(?<![\w.,/-])(?:
    (?P<date>\d{4}([-/.])\d{1,2}\2\d{1,2} | \d{1,2}([-/.])\d{1,2}\3\d{4})(?![\w/-]|\.\d)
  | (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)
  | (?P<insurance>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?P<card>\d(?:[ -]?\d){12,18})(?!\w|-\d)
  | (?P<phone>"""
    + PHONE.replace(" ", r"\ ")
    + "))",
    re.VERBOSE,
)
PHONE_ONLY = re.compile(PHONE)
#: How card numbers are usually written; other groupings count only with equal separators and if all digits together are valid.
CARD_LAYOUT = re.compile(r"\d{13,19}|\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,4}|\d{4}[ -]?\d{6}[ -]?\d{4,5}")
#: Country codes: no code begins with another one, and those not listed have three digits.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")


def permuted(value: int, size: int, key: bytes, use: str) -> int:
    """A keyed permutation of the numbers below ``size``."""
    low = math.isqrt(size - 1) + 1
    high = -(-size // low)

    def noise(turn: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{use}|{size}|{turn}|{half}".encode(), key=key, digest_size=32).digest())

    while True:  # the grid may be a little larger than the format; values outside are permuted again
        right, left = divmod(value, low)
        for turn in range(0, ROUNDS, 2):
            left = (left + noise(turn, right)) % low
            right = (right + noise(turn + 1, left)) % high
        value = right * low + left
        if value < size:
            return value


def permuted_characters(text: str, key: bytes, use: str) -> str:
    """Permute all texts with digits and letters in the same places; case and other characters stay."""
    value, size = 0, 1
    for c in text:
        alphabet = "0123456789" if c in "0123456789" else LETTERS if c.lower() in LETTERS else ""
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c.lower()), size * len(alphabet)
    value = permuted(value, size, key, use) if size > 1 else 0
    out = []
    for c in reversed(text):
        alphabet = "0123456789" if c in "0123456789" else LETTERS if c.lower() in LETTERS else ""
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at].upper() if c.isupper() else alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def _refilled(pattern: str, digits: str) -> str:
    """The digits (or letters) in the places that the pattern has for them."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return text
    body = digits[0] + permuted_characters(digits[1:-1], key, "card")
    return _refilled(text, body + check_digit(body))


def account(text: str, key: bytes) -> str:
    def remainder(s: str) -> int:
        return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97

    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or remainder(plain) != 1:
        return text
    body = permuted_characters(plain[4:], key, "account")
    return _refilled(text, f"{plain[:2]}{98 - remainder(plain[:2] + '00' + body):02d}{body}")


def permuted_day(day: date, key: bytes) -> date:
    """Another date; days up to the 12th and later ones each stay among themselves.

    So whether a date can be read in more than one way is the same before and after, and one
    date gets one pseudonym in all layouts.
    """
    month = (day.year - FIRST_YEAR) * 12 + day.month - 1
    if day.day <= 12:
        month, in_month = divmod(permuted(month * 12 + day.day - 1, 12 * MONTHS, key, "early day"), 12)
        return date(FIRST_YEAR + month // 12, month % 12 + 1, in_month + 1)
    value = permuted(LATE_DAYS[month] + day.day - 13, LATE_DAYS[-1], key, "late day")
    month = bisect_right(LATE_DAYS, value) - 1
    return date(FIRST_YEAR + month // 12, month % 12 + 1, value - LATE_DAYS[month] + 13)


def day(text: str, key: bytes) -> str:
    """A date becomes another date in the same layout; the month is the second number unless it can only be the first."""
    parts = re.split(r"(\D)", text)
    numbers = [int(x) for x in parts[::2]]
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if numbers[1] > 12 else (2, 1, 0)
    try:
        found = date(*(numbers[i] for i in order))
    except ValueError:
        return text
    if not FIRST_YEAR <= found.year < FIRST_YEAR + MONTHS // 12:
        return text
    new = permuted_day(found, key)
    fields = (new.year, new.month, new.day)
    padded = all(len(p) != 1 for p in parts[::2])
    return parts[1].join(f"{n:02d}" if padded else str(n) for n in (fields[order.index(i)] for i in range(3)))


def address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or parts[0] in (0, 127) or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return text
    value = permuted(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    while value >> 24 in (0, 127):
        value = permuted(value, 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4)))


def insurance(text: str, key: bytes) -> str:
    """Insurance numbers: areas 001 to 899 without 666, no group 00, no serial 0000."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return text
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permuted(value, 898 * 99 * 9999, key, "insurance"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def phone(text: str, key: bytes) -> str:
    """Phone numbers keep their country code; the rest is permuted as one number."""
    digits = re.sub(r"\D", "", text)
    country = CALLING_CODE.match(digits)[0] if text[0] == "+" else ""
    rest = digits[len(country) :]
    if not 7 <= len(rest) <= 14:
        return text
    return _refilled(text, country + permuted_characters(rest, key, "phone" + "+" * bool(country) + country))


def email(text: str, key: bytes) -> str:
    """Mail addresses keep their top-level domain."""
    name, dot, top = text.rpartition(".")
    return permuted_characters(name, key, "email") + dot + top


KINDS: dict[str, Callable[[str, bytes], str]] = {"date": day, "address": address, "insurance": insurance, "card": card, "phone": phone}


def first_valid(readings: Iterable[str], kind: Callable[[str, bytes], str], key: bytes) -> tuple[int, str] | None:
    """Length and pseudonym of the first reading that is valid."""
    return next(((len(text), new) for text in readings if (new := kind(text, key)) != text), None)


def up_to_separators(text: str) -> list[str]:
    """The text and its beginnings that end at a separator, longest first."""
    return [text, *(text[: m.start()] for m in reversed(list(re.finditer("[ -]", text))))]


def mail_reading(match: re.Match, key: bytes, again: bool) -> tuple[int, str] | None:
    return first_valid([match[0]], email, key)


def account_reading(match: re.Match, key: bytes, again: bool) -> tuple[int, str] | None:
    return first_valid(up_to_separators(match[0]), account, key)


def number_reading(match: re.Match, key: bytes, again: bool) -> tuple[int, str] | None:
    """``again`` tells that the number begins inside one that was not valid: then only usual layouts are cards."""
    if match.lastgroup != "card":
        return first_valid([match[0]], KINDS[match.lastgroup], key)
    cards = [text for text in up_to_separators(match[0]) if CARD_LAYOUT.fullmatch(text)]
    if not again and not (" " in match[0] and "-" in match[0]):
        cards.append(match[0])
    found = first_valid(cards, card, key)
    if not found and (number := PHONE_ONLY.match(match.string, match.start())):
        found = first_valid([number[0]], phone, key)
    return found


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    taken: list[tuple[int, int]] = []  # where mail addresses and accounts were replaced: their pseudonyms are as long, and are not read again
    replaced = 0
    for sign, pattern, reading in (("@", EMAIL, mail_reading), ("", IBAN, account_reading), ("", NUMBER, number_reading)):
        if sign not in text:
            continue
        out, done, at, failed, new = [], 0, 0, 0, []
        while match := pattern.search(text, at):
            start, end = match.span()
            i = bisect_right(taken, start, key=itemgetter(1))
            free = i == len(taken) or taken[i][0] >= end
            if free and (found := reading(match, key, start < failed)):
                out += text[done:start], found[1]
                done = at = start + found[0]
                new.append((start, done))
            else:  # another value may begin after the first blank
                at, failed = text.find(" ", start, end) + 1 or end, max(failed, end)
        text = "".join((*out, text[done:]))
        taken = sorted(taken + new)
        replaced += len(new)
    return text, replaced


def pseudonyms(text: Column, key: str) -> Column:
    """struct(text, n_replaced) for a text column."""
    secret = hashlib.blake2b(key.encode()).digest()

    @F.arrow_udf("struct<text: string, n_replaced: long>")
    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else pseudonymised(t, secret) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["text", "n_replaced"])

    return replace(text.cast("string"))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """The documents with all their columns, personal data in ``text`` replaced."""
    done = docs.select(F.struct("*").alias("row"), pseudonyms(F.col("text"), key).alias("new"))
    return done.select(F.col("row").withField("text", F.col("new.text")).alias("row")).select("row.*")
