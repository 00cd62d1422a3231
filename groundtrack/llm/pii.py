"""Replacing personal data by surrogates of the same type, gender, script and format.

Every replacement is a keyed permutation of all values of one shape. So one
entity has the same surrogate in every document, and different entities never
share one, without a table of entities that the tasks would have to agree on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groundtrack.llm import tables, words

EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)")
CARD = re.compile(r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)")
PHONE = re.compile(
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3}[ .-]?\d{3,4}(?!\d)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    # National numbers: 555-123-4567, 1-555-123-4567, 030 1234567 and 01 23 45 67 89.
    r"|(?<![\w+])(?<!\d[.-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ ./-]\d{3,5}[ -]?\d{3,5}|0\d(?:[ .-]\d\d){4})(?![.-]?\d)"
)
# One pass over all kinds, so that no surrogate is taken for a number of another kind.
NUMBERS = re.compile(rf"(?=[\d(+])(?:(?P<card>{CARD.pattern})|(?P<phone>{PHONE.pattern})|(?P<address>{ADDRESS.pattern}))")

# Forms of address before a name, by the gender they tell.
TITLES = {
    "male": ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"],
}
# Given names that stand in for each other, by gender and script.
GIVEN_NAMES = {
    "male latin": "James John Robert Michael David Thomas Daniel Paul Peter Lukas Hans Pierre Louis Carlos Diego Miguel".split(),
    "female latin": "Mary Anna Laura Sarah Emma Julia Sophie Clara Marie Camille Lucia Carmen Elena Helen Alice Ruth".split(),
    "male cyrillic": "Иван Пётр Сергей Дмитрий Андрей Николай Олег Павел".split(),
    "female cyrillic": "Анна Мария Ольга Елена Татьяна Ирина Наталья Вера".split(),
}
KNOWN = {name: group for group, names in GIVEN_NAMES.items() for name in names}
NAME = r"[^\W\d_a-zа-яß-öø-ÿ][^\W\d_]+"
PERSON = re.compile(
    rf"(?<!\w)(?:(?:{'|'.join(t for ts in TITLES.values() for t in ts)}|Dr)\.?\x20{NAME}(?:\x20{NAME})?|(?:{'|'.join(KNOWN)})\x20{NAME})(?!\w)"
)

# Every match of PERSON starts with one of these.
ANNOUNCES_NAME = [*(t for ts in TITLES.values() for t in ts), "Dr", *KNOWN]

# Letters that may take each other's place, so that names stay readable.
LETTER_CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоу", "бвгджзклмнпрст", "αειου", "βγδζθκλμνπρστ", "0123456789"]
CLASS_OF = {c: letters for letters in LETTER_CLASSES for c in letters}


class Surrogates:
    """Keyed one-to-one replacements."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _number(self, kind: str, *parts: int) -> int:
        data = repr((kind, parts)).encode()
        return int.from_bytes(hashlib.blake2b(data, key=self._key, digest_size=32).digest(), "big")

    def _shuffle(self, kind: str, value: int, size: int, back: bool) -> int:
        """A keyed permutation of the numbers below ``size``, or its inverse.

        A four-round Feistel network permutes a square of at least that size.
        Results outside are permuted on until one is inside.
        """
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in reversed(range(4)) if back else range(4):
                if back:
                    left, right = right ^ self._number(kind, size, turn, left) & mask, left
                else:
                    left, right = right, left ^ self._number(kind, size, turn, right) & mask
            value = left << half | right
            if value < size:
                return value

    def permute(self, kind: str, value: int, size: int, fits: Callable[[int], bool] = lambda v: True) -> int:
        """The next of the numbers below ``size`` that ``fits`` accepts, along a keyed circle through all of them.

        So no two numbers have the same successor, and none is its own unless it is the only one.
        """
        while True:
            value = self._shuffle(kind, (self._shuffle(kind, value, size, True) + 1) % size, size, False)
            if fits(value):
                return value

    def characters(self, kind: str, text: str, fits: Callable[[str], bool] = lambda t: True) -> str:
        """Replace letters and digits within their classes; other characters and the case of letters stay."""
        plain = "".join(c.lower() if c.lower() in CLASS_OF else c for c in text)
        places = [(i, CLASS_OF[c]) for i, c in enumerate(plain) if c in CLASS_OF]
        value, size = 0, 1
        for i, letters in places:
            value, size = value * len(letters) + letters.index(plain[i]), size * len(letters)

        def spelled(value: int) -> str:
            result = list(plain)
            for i, letters in reversed(places):
                value, place = divmod(value, len(letters))
                result[i] = letters[place].upper() if text[i] != plain[i] else letters[place]
            return "".join(result)

        shape = "".join(CLASS_OF[c][0] if c in CLASS_OF else c for c in plain)
        return spelled(self.permute(f"{kind} {shape}", value, size, lambda v: fits(spelled(v))))

    def email(self, text: str) -> str:
        name, domain = text.rsplit("@", 1)
        site, top = domain.rsplit(".", 1)
        return f"{self.characters('mailbox', name)}@{self.characters('domain', site)}.{top}"

    def address(self, text: str) -> str:
        """Private addresses stay private, public ones public; impossible ones change digit by digit."""
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return self.characters("address", text)
        value = int.from_bytes(bytes(parts), "big")
        own = _network(value)
        return str(IPv4Address(self.permute(f"address {own}", value, 1 << 32, lambda v: _network(v) == own)))

    def card(self, text: str) -> str:
        """Numbers with a right check digit get another such number; others one with a wrong digit."""
        digits = re.sub(r"\D", "", text)
        right = has_check_digit(digits)
        size = 10 ** len(digits)
        fits = lambda v: has_check_digit(str(v).zfill(len(digits))) == right
        new = iter(str(self.permute("card", int(digits), size, fits)).zfill(len(digits)))
        return re.sub(r"\d", lambda _: next(new), text)

    def phone(self, text: str) -> str:
        """The country code stays, and so does the 0 or 1 dialled before an area code.

        One number has one surrogate however its digits are grouped.
        """
        code = re.match(r"\+\d{1,3}(?=[ .(-])|1(?=[ .-])|0(?!\d\d[ .-]\d{3}[ .-]\d{4}$)|", text)[0]
        digits = iter(self.characters(f"phone {code}", re.sub(r"\D", "", text[len(code) :])))
        return code + re.sub(r"\d", lambda _: next(digits), text[len(code) :])

    def name(self, word: str) -> str:
        """Listed given names change places within their gender and script, other names change letters,
        never into a listed one.

        A listed name moves along a keyed order of its list, never to itself.
        """
        if word in KNOWN:
            group = KNOWN[word]
            order = sorted(GIVEN_NAMES[group], key=lambda n: self._number(f"{group} {n}"))
            return order[(order.index(word) + 1) % len(order)]
        return self.characters("name", word, lambda new: new.capitalize() not in KNOWN)


def _network(address: int) -> tuple[bool, ...]:
    ip = IPv4Address(address)
    return ip.is_private, ip.is_reserved, ip.is_multicast


def has_check_digit(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, int]:
    """The text with surrogates, and the number of replacements.

    Names found next to a title or given name are also replaced where they
    stand alone, so that every mention of a person stays the same person.
    """
    count = 0

    def swap(make: Callable[[str], str]) -> Callable[[re.Match], str]:
        def new(match: re.Match) -> str:
            nonlocal count
            count += 1
            return make(match[0])

        return new

    people = set()
    if any(start in text for start in ANNOUNCES_NAME):
        people = {w for m in PERSON.finditer(text) for w in re.findall(NAME, m[0])}
    people -= {title for titles in TITLES.values() for title in titles} | {"Dr"}
    if people:
        alone = re.compile(rf"(?<![\w@.])(?:{'|'.join(sorted(map(re.escape, people), key=len, reverse=True))})(?![\w@])")
        text = alone.sub(swap(surrogates.name), text)
    if "@" in text:
        text = EMAIL.sub(swap(surrogates.email), text)

    def number(match: re.Match) -> str:
        return swap(getattr(surrogates, match.lastgroup))(match)

    return NUMBERS.sub(number, text), count


def _replace(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in words.blocks(batches):
            done = [(None, 0) if t is None else replace_entities(t, surrogates) for t in batch["text"].to_pylist()]
            texts, counts = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=["doc_id", "text", "n_replaced"],
            )

    return run


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers and names in ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``text`` and ``n_replaced``. Null
    texts stay null. Whoever has ``key`` can undo the replacements, so keep it
    apart from the texts. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_replace(key), "doc_id long, text string, n_replaced long")


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the documents table with surrogates; the key is ``spark.groundtrack.surrogateKey``."""
    key = spark.conf.get("spark.groundtrack.surrogateKey", "surrogates")
    return with_surrogates(tables.documents(spark, data_dir), key.encode())
