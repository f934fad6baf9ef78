"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every validated value is read as a number within its format and moved by a keyed
permutation of all values of that format, built from a Feistel network. So a card number
stays a valid card number and a date a date, equal values get equal pseudonyms in all
documents, and no value maps to itself.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROUNDS = 8
KINDS = ("email", "card", "phone", "ssn", "ip", "date", "iban")

#: Country codes by the fewest and most digits that follow them; the last line has all other codes.
PHONE_LENGTHS = (
    ("1|7", 10, 10),
    ("3[34]|351|4[018]", 9, 9),
    ("4[57]", 8, 8),
    ("44", 9, 10),
    ("49", 6, 11),
    ("2(?:[07]|[1-689]\\d)|(?!351)3(?:[01269]|[578]\\d)|4(?:[36]|2\\d)|5(?:[1-8]|[09]\\d)|6(?:[0-6]|[789]\\d)|8(?:[1246]|[03578]\\d)|9(?:[0-58]|[679]\\d)", 6, 12),
)
#: Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

_EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]++)(@(?:[\w-]+\.)+[A-Za-z]{2,})")
_SPACE = r"[ \xa0\u202f]"
_GAP = rf"\)?(?:{_SPACE}|[./-])?\(?"
_ABROAD = re.compile(rf"(?:\+|00(?=\d{{1,3}}(?:{_SPACE}|[./-])))(?:" + "|".join(
    # A last group of one digit is more likely the next word of the text.
    rf"(?P<code{k}>{code})(?:{_SPACE}?\(0\))?(?P<own{k}>(?:{_GAP}\d){{{least},{most}}})(?<=\d\d)" for k, (code, least, most) in enumerate(PHONE_LENGTHS)) + r")(?!\w)")
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})\d\d(?:{_SPACE}?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_LENGTHS.items())
_NUMBER = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<date>\d{4}-\d\d-\d\d(?=T\d\d:|(?!\w))|(?:\d\d-\d\d-|\d\d[./]\d\d[./])\d{4}(?!\w))"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w])"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\w)"
    rf"|(?P<abroad>{re.sub(r'[?]P<[a-z]+[0-9]>', '?:', _ABROAD.pattern)})"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"
    rf"|(?=[A-Za-z]{{2}}\d\d)(?P<iban>(?i:{_IBAN}))(?!\w))"
)
# How cards are printed; tells them from other numbers next to them.
_PRINTED_CARD = re.compile(r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)")
_DIGITS = re.compile(r"\d+")


class Permutation:
    """A keyed permutation of 0 .. size-1 without fixed points, for any size over 1."""

    def __init__(self, key: bytes, name: str, size: int) -> None:
        self.size, self.width = size, isqrt(size - 1) + 1
        self._keys = [blake2b(f"{name}:{size}:{k}".encode(), key=key, digest_size=32).digest() for k in range(ROUNDS)]

    def _value(self, k: int, x: int) -> int:
        n = self.width.bit_length() // 8 + 9
        out = b"".join(blake2b(x.to_bytes(x.bit_length() // 8 + 1, "big"), key=self._keys[k], digest_size=64, salt=i.to_bytes(8, "big")).digest() for i in range(n // 64 + 1))
        return int.from_bytes(out[:n], "big")

    def _walk(self, x: int, forth: bool) -> int:
        w = self.width
        while True:
            a, b = divmod(x, w)
            for k in range(ROUNDS) if forth else reversed(range(ROUNDS)):
                a, b = (b, (a + self._value(k, b)) % w) if forth else ((b - self._value(k, a)) % w, a)
            x = a * w + b
            if x < self.size:
                return x

    def __call__(self, x: int) -> int:
        return self._walk((self._walk(x, True) + 1) % self.size, False)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _fill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def iban_digits(country: str, account: str) -> str:
    """The two check digits that complete an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


class Pseudonymizer:
    """Replaces personal values in texts; ``key`` decides the pseudonyms."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key, digest_size=32).digest()
        self._permutation = lru_cache(4096)(lambda name, size: Permutation(self.key, name, size))
        self._replaced = lru_cache(65536)(self._replace)

    def _within(self, name: str, x: int, size: int, valid: Callable[[int], bool]) -> int:
        """Move x along the permutation to the next value that is valid too."""
        move = self._permutation(name, size)
        y = move(x)
        while not valid(y):
            y = move(y)
        return y

    def _replace(self, kind: str, value: str) -> str | None:
        """The pseudonym of a value, or None if it isn't valid for its kind."""
        digits = "".join(c for c in value if c.isdigit())
        if kind == "email":
            return self._email(value)
        if kind == "card":
            body = digits[:-1]
            if luhn_digit(body) != int(digits[-1]) or not int(digits):
                return None
            new = str(self._permutation("card", 10 ** len(body))(int(body))).zfill(len(body))
            return _fill(value, new + str(luhn_digit(new)))
        if kind == "iban":
            return self._iban(value)
        if kind == "abroad":
            parts = _ABROAD.fullmatch(value).groupdict()
            code, own = next((parts[f"code{k}"], parts[f"own{k}"]) for k in range(len(PHONE_LENGTHS)) if parts[f"code{k}"])
            if code != "1":
                # The first digit tells mobile from fixed lines and stays.
                number = "".join(c for c in own if c.isdigit())
                moved = self._permutation(f"phone {code} {number[0]}", 10 ** (len(number) - 1))(int(number[1:]))
                return value[:-len(own)] + _fill(own, number[0] + str(moved).zfill(len(number) - 1))
        if kind in ("phone", "abroad"):
            ahead, own = digits[:-10], int(digits[-10:])
            regular = lambda x: x // 10**7 >= 200 and x // 10**4 % 1000 >= 200
            new = self._within("phone", own, 10**10, lambda x: regular(x) == regular(own))
            return _fill(value, ahead + str(new).zfill(10))
        if kind == "ssn":
            valid = lambda x: x // 10**6 not in (0, 666) and x // 10**6 < 900 and x // 10**4 % 100 > 0 and x % 10**4 > 0
            return _fill(value, str(self._within("ssn", int(digits), 10**9, valid)).zfill(9)) if valid(int(digits)) else None
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255 or any(str(p) != x for p, x in zip(parts, value.split("."))):
                return None
            return ".".join(str(b) for b in self._permutation("ip", 1 << 32)(int.from_bytes(bytes(parts), "big")).to_bytes(4, "big"))
        return self._date(value)

    def _email(self, value: str) -> str:
        local, at, host = value.partition("@")
        return (self._signs(local) or f"x{local}") + at + host

    def _iban(self, value: str) -> str | None:
        """Country and the kind of each sign stay; the check digits are made anew."""
        signs = "".join(c for c in value if c.isalnum()).upper()
        country, account = signs[:2], signs[4:]
        if iban_digits(country, account) != signs[2:4]:
            return None
        new = self._signs(account, f"iban {country} ")
        left = iter(country + iban_digits(country, new) + new)
        shown = "".join(next(left) if c.isalnum() else c for c in value)
        return shown.lower() if value.islower() else shown

    def _signs(self, value: str, name: str = "") -> str | None:
        """Letters and digits move within their class, others stay; None if there are only others."""
        classes = [next(((first, n) for first, n in (("a", 26), ("A", 26), ("0", 10)) if 0 <= ord(c) - ord(first) < n), None) for c in value]
        size, x = 1, 0
        for c, kind in zip(value, classes):
            if kind:
                size, x = size * kind[1], x * kind[1] + ord(c) - ord(kind[0])
        if size == 1:
            return None
        x, out = self._permutation(name + "".join(k[0] if k else "." for k in classes), size)(x), []
        for c, kind in zip(reversed(value), reversed(classes)):
            if kind:
                x, rest = divmod(x, kind[1])
                c = chr(ord(kind[0]) + rest)
            out.append(c)
        return "".join(reversed(out))

    def _date(self, value: str) -> str | None:
        """A day between 1900 and 2099 stays there; day first, or month first if only that is a date."""
        sign = value[2]
        forms = ["%Y-%m-%d"] if value[4] == "-" else [f"%d{sign}%m{sign}%Y", f"%m{sign}%d{sign}%Y"]
        first, last = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
        for form in forms:
            try:
                day = dt.datetime.strptime(value, form).toordinal()
            except ValueError:
                continue
            if first <= day <= last:
                moved = dt.date.fromordinal(first + self._permutation("date", last - first + 1)(day - first))
                return moved.strftime(form)
        return None

    def __call__(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many values of each kind it had."""
        counts = dict.fromkeys(KINDS, 0)

        def numbers(part: str) -> Iterator[str]:
            end = at = 0
            while match := _NUMBER.search(part, at):
                kind, (start, stop) = match.lastgroup, match.span()
                new = self._replaced(kind, match[0])
                if new is None and kind == "card":
                    # The card may stand before or after another number.
                    for digits in _DIGITS.finditer(part, start, stop):
                        if (printed := _PRINTED_CARD.match(part, digits.start())) and (new := self._replaced(kind, printed[0])):
                            start, stop = printed.span()
                            break
                if new is not None:
                    counts["phone" if kind == "abroad" else kind] += 1
                    yield part[end:start] + new
                    end = stop
                # What only looks like an IBAN may hold other numbers.
                at = start + 4 if new is None and kind == "iban" else stop
            yield part[end:]

        parts, end = [], 0
        for match in _EMAIL.finditer(text) if "@" in text else ():
            counts["email"] += 1
            parts += [*numbers(text[end:match.start()]), self._replaced("email", match[0])]
            end = match.end()
        return "".join([*parts, *numbers(text[end:])]), counts


def pseudonymized(key: bytes) -> Callable[[Column | str], Column]:
    """A column function from text to the text with pseudonyms and a count of each kind."""

    @arrow_udf("struct<text:string," + ",".join(f"n_{k}:bigint" for k in KINDS) + ">")
    def swap(text: pa.Array) -> pa.Array:
        worker = Pseudonymizer(key)
        found = [worker(x) if (x := value.as_py()) is not None else (None, dict.fromkeys(KINDS, 0)) for value in text]
        columns = [pa.array([x for x, _ in found], pa.string())] + [pa.array([n[k] for _, n in found], pa.int64()) for k in KINDS]
        return pa.StructArray.from_arrays(columns, ["text", *(f"n_{k}" for k in KINDS)])

    return swap


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, the whole text with pseudonyms and the number of values of each kind.

    Covers e-mail addresses, card numbers and IBANs with right check digits, phone numbers
    with a country code (after + or 00) or in North American groups, social security
    numbers, IPv4 addresses and calendar dates. Invalid values stay as they are, and so do
    national phone numbers of other countries. A null text stays null, with counts of 0.
    """
    return docs.select("doc_id", pseudonymized(key)("text").alias("swapped")).select("doc_id", "swapped.*")
