"""Pseudonyms that keep their format: a keyed permutation of personal numbers and dates.

A found value is read as a number below the count of all values of its format, permuted by a
Feistel network keyed with a secret, and written back into the same layout. Card numbers and
account numbers get a fresh valid checksum, dates stay dates, addresses stay addresses. The
same value becomes the same pseudonym in every document however it is punctuated, so links
between documents survive, and whoever holds the key can invert it.

Formats: payment cards, IBANs, phone numbers, IPv4 addresses, nine-digit social-security numbers,
dates from 1900 to 2099 in three layouts, and the local part of e-mail addresses. What fails its
format's check is left alone: a number with a wrong checksum or of a length its issuer does not
use (an ISBN, a timestamp, an order number), a 300 in an IP address, a 30th of February, a local
part beyond 64 characters. Null texts stay null; everything else in a text is unchanged.

Digits or capitals that follow a card or account number are not taken for a part of it: an
IBAN ends at its country's length, a card at the first gap where its checksum is right.

Dates with slashes are month/day/year, or day/month/year where that is the only valid reading.
A date keeps the width of its day and month and whether the day can be a month, so that the
pseudonym fits every layout and is read in the same order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import text_rows

ROUNDS = 10
_FIRST, _LAST = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

_FORMATS = r"""(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]+\.[A-Za-z0-9.-]))
    |(?P<iban>\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b)
    |(?<![0-9A-Za-z.])(?:
      (?P<phone>\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]){6,8}|\([0-9]{3}\)\x20?[0-9]{3}[.-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})
     |NUMBER
     |(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
     |(?P<date>[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})
     |(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
    )(?![0-9A-Za-z]|\.[0-9])"""
_NUMBER = r"(?P<number>[0-9](?:[\x20-]?[0-9]){12,18})"
_PATTERN = re.compile(_FORMATS.replace("NUMBER", _NUMBER), re.VERBOSE | re.ASCII)
#: For digits that look like a card number and are none.
_OTHERS = re.compile(_FORMATS.replace("NUMBER", "(?!)"), re.VERBOSE | re.ASCII)
#: Card numbers by length: 13 digits, 14, 15, 16, and 17 to 19.
_ISSUED = re.compile("4[0-9]{12}|3[0689][0-9]{12}|3[47][0-9]{13}|[0-9]{16}|[56][0-9]{16,18}")
#: No valid address has a longer local part.
_LONGEST_LOCAL_PART = 64
#: Characters of an IBAN by country.
_IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        x.split(":")
        for x in """15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV
        22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG
        25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV
        29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU""".split()
    )
    for country in countries.split(",")
}
#: Every format has one of these.
_MAYBE = re.compile("[0-9@]")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. ``size`` - 1: additive Feistel rounds on a slightly larger
    square, repeated until the result is inside. ``back`` inverts it."""
    width = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, width)
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            source = right if i % 2 == 0 else left
            drawn = hashlib.blake2b(b"%s %d %d %d" % (kind.encode(), size, i, source), key=key, digest_size=24).digest()
            step = int.from_bytes(drawn, "big") * (-1 if back else 1)
            if i % 2 == 0:
                left = (left + step) % width
            else:
                right = (right + step) % width
        value = left * width + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus itself pass the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_number(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4]))


def _is_card(digits: str) -> bool:
    return _ISSUED.fullmatch(digits) is not None and luhn_digit(digits[:-1]) == digits[-1]


def _is_iban(plain: str) -> bool:
    return _iban_number(plain) % 97 == 1


def _is_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits < "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _card_end(text: str) -> int:
    """Where the first card number ends that starts ``text`` and has a gap behind it; 0 if there is none."""
    digits = ""
    for part in re.finditer("[0-9]+", text):
        digits += part[0]
        if _is_card(digits):
            return part.end()
    return 0


def _iban_end(text: str) -> int:
    """Where the IBAN that starts ``text`` ends by its country's length."""
    plain = ""
    for part in re.finditer("[^ ]+", text):
        plain += part[0]
        if len(plain) == _IBAN_LENGTHS.get(text[:2]) and _is_iban(plain):
            return part.end()
    return len(text)


def _date_kind(day: date) -> tuple[bool, bool, bool]:
    return day.day > 9, day.day > 12, day.month > 9


_ENDS = {"number": _card_end, "iban": _iban_end}


def _fill(layout: str, symbols: str) -> str:
    """``layout`` with its letters and digits replaced in order."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in layout)


class Pseudonyms:
    """Rewrites values of the known formats under one key."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key if len(key) <= 64 else hashlib.blake2b(key).digest(), back

    def _digits(self, digits: str, kind: str) -> str:
        return f"{permute(int(digits), 10 ** len(digits), self.key, kind, self.back):0{len(digits)}d}"

    def number(self, text: str) -> str:
        new = re.sub("[^0-9]", "", text)
        begins_with_card = _is_card(new[:16])
        while True:
            body = self._digits(new[:-1], "card")
            new = body + luhn_digit(body)
            # The result must be read like the original: as a card, and up to the same place.
            if _is_card(new) and _is_card(new[:16]) == begins_with_card and _card_end(_fill(text, new)) == len(text):
                return _fill(text, new)

    def phone(self, text: str) -> str:
        digits = re.sub("[^0-9]", "", text)
        keep = len(digits) - min(10, len(digits) - text.startswith("+"))
        return _fill(text, digits[:keep] + self._digits(digits[keep:], "phone"))

    def ssn(self, text: str) -> str:
        digits = text.replace("-", "")
        if not _is_ssn(digits):
            return text
        while True:
            digits = self._digits(digits, "ssn")
            if _is_ssn(digits):
                return _fill(text, digits)

    def ip(self, text: str) -> str:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, self.key, "ip", self.back)
        return ".".join(map(str, new.to_bytes(4, "big")))

    def date(self, text: str) -> str:
        parts = re.split("([^0-9])", text)
        for order in {"-": ("ymd",), ".": ("dmy",), "/": ("mdy", "dmy")}[parts[1]]:
            year, month, day = (int(parts[2 * order.index(c)]) for c in "ymd")
            try:
                found = date(year, month, day)
            except ValueError:
                continue
            if _FIRST <= found.toordinal() <= _LAST:
                break
        else:
            return text
        new = found
        while True:
            new = date.fromordinal(_FIRST + permute(new.toordinal() - _FIRST, _LAST - _FIRST + 1, self.key, "date", self.back))
            if _date_kind(new) == _date_kind(found):
                break
        for c, value in zip("ymd", (new.year, new.month, new.day), strict=True):
            at = 2 * order.index(c)
            parts[at] = f"{value:0{len(parts[at])}d}"
        return "".join(parts)

    def iban(self, text: str) -> str:
        plain = text.replace(" ", "")
        if not _is_iban(plain):
            return text
        body = plain[4:]
        while True:
            body = self.symbols(body, "iban")
            check = 98 - _iban_number(plain[:2] + "00" + body) % 97
            new = _fill(text, f"{plain[:2]}{check:02d}{body}")
            if _iban_end(new) == len(text):
                return new

    def email(self, text: str) -> str:
        if len(text) > _LONGEST_LOCAL_PART:
            return text
        return _fill(text, self.symbols("".join(c for c in text if c.isalnum()), "email"))

    def symbols(self, text: str, kind: str) -> str:
        """Permutes letters among letters and digits among digits, place by place."""
        value, size = 0, 1
        for c in text:
            base = 10 if c.isdigit() else 26
            value, size = value * base + (int(c) if base == 10 else _LETTERS.index(c.lower())), size * base
        if size == 1:
            return text
        value, out = permute(value, size, self.key, kind, self.back), []
        for c in reversed(text):
            value, at = divmod(value, 10 if c.isdigit() else 26)
            out.append(str(at) if c.isdigit() else _LETTERS[at].upper() if c.isupper() else _LETTERS[at])
        return "".join(reversed(out))

    def rewrite(self, text: str) -> tuple[str, int]:
        """The text with every value replaced, and how many were."""
        changed, at, parts = 0, 0, []
        while found := _PATTERN.search(text, at):
            if found.lastgroup == "number" and not _card_end(found[0]):
                begin, gap = found.start(), re.search("[^0-9]|$", found[0]).start()
                found = _OTHERS.match(text, begin)
                if not found:
                    parts.append(text[at : begin + gap])
                    at = begin + gap
                    continue
            kind, value = found.lastgroup, found[0]
            if kind in _ENDS:
                value = value[: _ENDS[kind](value)]
            new = getattr(self, kind)(value)
            changed += new != value
            parts += text[at : found.start()], new
            at = found.start() + len(value)
        return "".join(parts) + text[at:], changed


def _rewriter(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            done = [names.rewrite(t) if t and _MAYBE.search(t) else (t, 0) for t in batch.column("text").to_pylist()]
            texts, counts = zip(*done, strict=True) if done else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"])

    return rewrite


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the rewritten ``text`` and ``n_replaced``."""
    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rewriter(key), f"doc_id {kind}, text string, n_replaced long").withColumnRenamed("doc_id", id_col)
