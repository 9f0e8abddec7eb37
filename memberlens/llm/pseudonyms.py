"""Pseudonyms for personal data that keep its format and its links.

Card, bank account and social security numbers, phone numbers, network addresses, e-mail
addresses, access tokens and dates are found in the text, checked (check digits, value ranges,
real calendar days) and replaced by another valid value of the same format. The replacement is a
keyed permutation (a Feistel network), so equal values get equal pseudonyms in every document,
different values get different ones, and only the key's holder can compute them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from memberlens.llm.batches import append_columns, texts

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# Starts and ends are held so that a match is never part of a longer number or name.
_FOUND = re.compile(
    r"""
      (?P<email> (?<![\w.+-]) [A-Za-z0-9_+-]+ (?:\.[A-Za-z0-9_+-]+)* @ (?:[A-Za-z0-9-]+\.)+ [A-Za-z]{2,} )
    | (?P<secret> (?<![A-Za-z]) (?i:token|secret|password|api[_-]?key|access[_-]?key) ["']?\s*[=:]\s*["']? (?:[0-9a-f]{32,64} | [0-9A-F]{32,64}) (?![0-9A-Za-z]) )
    | (?P<iban> (?<!\w) [A-Z]{2}\d{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})? (?!\w) )
    | (?P<ip> (?<![\w.]) \d{1,3} (?:\.\d{1,3}){3} (?! \w | \.\d ) )
    | (?P<date> (?<![\w./-]) (?: \d{4}-\d\d?-\d\d? | \d\d?/\d\d?/\d{4} | \d\d?\.\d\d?\.\d{4} ) (?! (?![Tt]\d)\w | [./-]\d ) )
    | (?P<ssn> (?<![\w-]) \d{3}-\d\d-\d{4} (?![\w-]) )
    | (?P<phone> (?<![\w.]) (?: \+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}
                              | \+\d{1,3}[ .-]? (?:\(\d{1,4}\)[ .-]?)? \d{1,4} (?:[ .-]?\d{2,4}){1,4}
                              | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4} ) (?! \w | [.-]\d ) )
    | (?P<card> (?<![\w.+-]) \d(?:[ -]?\d){12,18} (?! \w | [.-]\d ) )
    """,
    re.VERBOSE | re.ASCII,
)
# How cards print their numbers: no group has less than four digits, but for a last one of three.
_PRINTED_CARD = re.compile(r"(?=(?:[ -]?\d){13,19}\Z)\d{4,}(?:[ -]\d{4,})*(?:[ -]\d{3})?", re.ASCII)
# What gets replaced holds a digit or an at sign; texts with neither are passed over.
_WORTH_A_LOOK = re.compile(r"[0-9@]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0..size-1: a Feistel network over the next even number of bits,
    repeated until it lands within ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            seed = b"%s|%d|%d|%d" % (kind.encode(), size, turn, right)
            mixed = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def _check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _digits(digits: str, key: bytes, kind: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, f"{kind}{len(digits)}")).zfill(len(digits)) if digits else ""


def _is_card(found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    return _check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _card(found: str, key: bytes) -> str | None:
    if not _is_card(found):
        return None
    digits = re.sub(r"\D", "", found)
    new = _digits(digits[:-1], key, "card")
    return _refill(found, new + _check_digit(new))


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    own = re.sub(r"\D", "", plain[4:])
    account = _refill(plain[4:], _digits(own, key, "iban"))
    new = iter(f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02d}{account}")
    return "".join(c if c == " " else next(new) for c in found)


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255 or any(p != str(int(p)) for p in found.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(found: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if "-" in found else "%d.%m.%Y" if "." in found else "%m/%d/%Y" if int(found.split("/")[0]) <= 12 else "%d/%m/%Y"
    try:
        day = datetime.datetime.strptime(found, form).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    new = datetime.date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    # A day above 12 can stand first or second in a slashed date; the new one is written month first.
    text = new.strftime("%m/%d/%Y" if "/" in found else form)
    # A date with a one-digit day or month is written without leading zeros.
    return re.sub(r"\b0", "", text) if re.search(r"\b\d\b", found) else text


def _ssn(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    rest, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "ssn"), 9999)
    return f"{areas[rest // 99]:03d}-{rest % 99 + 1:02d}-{serial + 1:04d}"


def _phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 8 <= len(digits) <= 15:
        return None
    # The last digits identify the line however the number is written; a country code stays.
    own = min(10, len(digits) - (1 if found[0] == "+" else 0))
    return _refill(found, digits[:-own] + _digits(digits[-own:], key, "phone"))


def _email(found: str, key: bytes) -> str:
    name, _, host = found.rpartition("@")
    letters = [c for c in name if c.isalnum()]
    sizes = [10 if c.isdigit() else 26 for c in letters]
    value = size = 0
    for c, n in zip(letters, sizes):
        value, size = value * n + (int(c) if n == 10 else ord(c.lower()) - 97), (size or 1) * n
    value = permute(value, size, key, f"email{''.join('9' if n == 10 else 'a' for n in sizes)}@{host.lower()}") if letters else 0
    new = []
    for c, n in zip(reversed(letters), reversed(sizes)):
        value, at = divmod(value, n)
        new.append(str(at) if n == 10 else chr((65 if c.isupper() else 97) + at))
    return "".join(new.pop() if c.isalnum() else c for c in name) + "@" + host


def _secret(found: str, key: bytes) -> str:
    token = re.search("[0-9A-Fa-f]+$", found)[0]
    new = f"{permute(int(token, 16), 16 ** len(token), key, f'hex{len(token)}'):0{len(token)}x}"
    return found[: -len(token)] + (new.upper() if token.upper() == token else new)


_REPLACE = {"email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


def _readings(kind: str, found: str, inside: bool) -> list[str]:
    """The beginnings of ``found`` that may be the value, likeliest first, since words in capitals or
    other numbers (a card's expiry date or security code, a postcode) may follow it.

    ``inside`` says that the match begins within digits that were no card number as a whole. There,
    only a number printed like a card's counts, and none that begins like a year.
    """
    if kind not in ("card", "iban", "phone"):
        return [found]
    gaps = list(re.finditer("[ -]" if kind == "card" else " ", found))
    parts = [*(found[: gap.start()] for gap in gaps), found]
    if kind != "card":
        return parts[::-1]
    printed = [p for p in parts if _PRINTED_CARD.fullmatch(p)] if found[:4].isdigit() else []
    if inside:
        return [] if found.startswith(("0", "1", "20")) else printed
    # Digits in other groups count as a whole, unless a card number begins further on in them.
    if found in printed or re.search("[0-9]{4}", found) and any(_is_card(p) for gap in gaps for p in _readings(kind, found[gap.end() :], True)):
        return printed
    return [*printed, found]


def _replace_all(text: str, replace: Callable[[str, str], str | None]) -> tuple[str, int]:
    """``text`` with all values replaced, and their number. After a match without a valid value the
    search goes on within it, since a value may follow other digits."""
    out, done, at, failed, n = [], 0, 0, 0, 0
    while match := _FOUND.search(text, at):
        kind, start = match.lastgroup, match.start()
        for found in _readings(kind, match[0], start < failed):
            if (new := replace(kind, found)) is not None:
                out += text[done:start], new
                done = at = start + len(found)
                n += 1
                break
        else:
            at = start + 1
            if kind == "card":
                failed = max(failed, match.end())
    return "".join([*out, text[done:]]), n


def pseudonymize(df: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace the personal data in ``text_col`` by pseudonyms and add how many were replaced.

    Numbers that fail their check (a card number with a wrong check digit, a 300 in a network
    address, the 31st of February) are not personal data and stay, as does all other text.
    A null text stays null. ``key`` is 1 to 64 secret bytes; another key gives other pseudonyms.
    """

    def start():
        replace = lru_cache(100_000)(lambda kind, found: _REPLACE[kind](found, key))

        def compute(batch):
            out, counts = [], []
            for text in texts(batch, text_col):
                new, n = _replace_all(text, replace) if text and _WORTH_A_LOOK.search(text) else (text, 0)
                out.append(new)
                counts.append(n)
            return [pa.array(out, pa.string()), pa.array(counts, pa.int64())]

        return compute

    columns = df.columns
    return append_columns(df, text_col, f"`{text_col}` string, `{count_col}` long", start).select(*[f"`{c}`" for c in columns if c.lower() != count_col.lower()], count_col)
