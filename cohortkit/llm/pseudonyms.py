"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value found is read as a number in the range of values of its own
format, permuted there by a keyed Feistel network, and written back in the
same format. The permutation depends only on key and format, so one value has
one pseudonym in all documents, different values never collide, and whoever
holds the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
VALUE = re.compile(
    # A name starts where no name goes on before it, so that a long run of letters is looked at once.
    r"(?<![A-Za-z0-9._%+-])(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![0-9.-])(?:"
    r"(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"|(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})"
    r"|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    # Ten digits with or without a country code, or 8 to 15 digits in any groups after a plus sign.
    r"|(?P<phone>(?:\+?[0-9]{1,3}[ .-]?)?(?:\(?[0-9]{3}\)?[ .-]|\([0-9]{3}\))[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    r"|\+[0-9](?:(?:[ .-]|[ .-]?\(|\)[ .-]?)?[0-9]){7,14})"
    r"|(?P<card>[0-9](?:[ -]?[0-9]){12,18})"
    r")(?![0-9]|[.-][0-9])"
)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``; ``back`` undoes it.

    A balanced Feistel network on the next even number of bits, repeated until
    the result falls in the range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mix(turn: int, part: int) -> int:
        told = b"%d|%d|%s|" % (turn, size, kind.encode()) + part.to_bytes(width, "big")
        return int.from_bytes(hashlib.blake2b(told, key=key, digest_size=min(64, width)).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = (right ^ mix(turn, left), left) if back else (right, left ^ mix(turn, right))
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _refill(shape: str, characters: str) -> str:
    """``shape`` with its digits replaced by ``characters`` in order."""
    new = iter(characters)
    return re.sub(r"[0-9]", lambda _: next(new), shape)


def _digits(text: str, kind: str, move: Callable[[int, int, str], int]) -> str:
    digits = re.sub(r"[^0-9]", "", text)
    return _refill(text, str(move(int(digits), 10 ** len(digits), kind)).zfill(len(digits)))


def card_in(text: str) -> str:
    """The fewest leading groups of ``text`` that make a card number, so an expiry date behind it is not part of it."""
    for group in re.finditer(r"[0-9]+", text):
        digits = re.sub(r"[^0-9]", "", text[: group.end()])
        if len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1]:
            return text[: group.end()]
    return ""


def _card(text: str, kind: str, move: Callable[[int, int, str], int]) -> str | None:
    """Card numbers go to card numbers that are found again in the same place."""
    if not text:
        return None
    new = text
    while True:
        body = re.sub(r"[^0-9]", "", new)[:-1]
        body = str(move(int(body), 10 ** len(body), kind)).zfill(len(body))
        new = _refill(text, body + check_digit(body))
        if card_in(new) == new:
            return new


def _date(text: str, kind: str, move: Callable[[int, int, str], int]) -> str | None:
    try:
        day = date.fromisoformat(text).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    return date.fromordinal(FIRST_DAY + move(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind)).isoformat()


def _ip(text: str, kind: str, move: Callable[[int, int, str], int]) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32, kind).to_bytes(4, "big")))


def _email(text: str, kind: str, move: Callable[[int, int, str], int]) -> str:
    """Letters and digits before the @ move within their alphabets; punctuation and domain stay."""
    name, domain = text.split("@")
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"]
    places = [next((a for a in alphabets if c in a), c) for c in name]
    number, size = 0, 1
    for character, alphabet in zip(name, places):
        number, size = number * len(alphabet) + alphabet.index(character), size * len(alphabet)
    number = move(number, size, f"{kind}@{domain}")
    new = []
    for alphabet in reversed(places):
        number, place = divmod(number, len(alphabet))
        new.append(alphabet[place])
    return "".join(reversed(new)) + "@" + domain


FORMATS = {"email": _email, "date": _date, "ip": _ip, "ssn": _digits, "phone": _digits, "card": _card}


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """``text`` with every valid value replaced, and how many there were."""
    move = lambda value, size, kind: permute(value, size, key, kind, back)
    parts, done, at = [], 0, 0
    while found := VALUE.search(text, at):
        kind = found.lastgroup
        value = card_in(found.group()) if kind == "card" else found.group()
        new = FORMATS[kind](value, kind, move)
        if new is None:
            # A valid value may start at a later group of digits.
            at = found.start() + 1
            continue
        parts += [text[done : found.start()], new]
        done = at = found.start() + len(value)
    return "".join([*parts, text[done:]]), len(parts) // 2


def pseudonymise_texts(docs: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text`` with pseudonyms, and ``n_values`` replaced.

    Values that look right but are not valid (a 13th month, an octet of 300,
    a card number that fails its check digit) stay as they are. A null text stays null with 0 values; repeated rows give
    equal texts. Other columns are not read. ``secret`` has 16 to 64 bytes.
    """
    if not 16 <= len(secret) <= 64:
        raise ValueError("secret must have 16 to 64 bytes")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if value is None else pseudonymise(value, secret) for value in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [key, "text", "n_values"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rewrite, f"`{key}` {kind}, text string, n_values long")
