"""Names and numbers in ordinary punctuation. All persons and numbers are made up for these tests."""

import re
import time

import pytest

from groundtrack.llm import pii

SURROGATES = pii.Surrogates(b"k")


@pytest.mark.parametrize("text", ["met her (Mrs. Smith) there", '"Dr. Smith said', "Hello,Mr Smith!", "[Anna Smith]"])
def test_names_behind_punctuation(text):
    new, count = pii.replace_entities(text, SURROGATES)
    assert count and "Smith" not in new


@pytest.mark.parametrize(
    "number", ["555-123-4567", "202.555.0143", "030 1234567", "1-202-555-0143", "020 7946 0958", "01 23 45 67 89", "(030) 123 4567"]
)
def test_national_phone_numbers(number):
    new, count = pii.replace_entities(f"Call {number}.", SURROGATES)
    assert count == 1 and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}.")
    assert not number.startswith("0") or new[5] == "0"


@pytest.mark.parametrize("text", ["on 2023-11-05 10:30", "05.11.2023 10:30", "ISSN 0306-4061", "3.14159265 of 1000000", "1.234.567 items"])
def test_other_numbers_stay(text):
    assert pii.replace_entities(text, SURROGATES) == (text, 0)


def test_each_number_is_replaced_once():
    for i in range(200):
        for text in (f"4111 1111 1111 {i:04d}", f"10.0.0.{i}", f"202-555-{i:04d}"):
            assert pii.replace_entities(text, SURROGATES)[1] == 1


def test_no_name_is_kept_or_shared():
    surrogates = pii.Surrogates(b"made-up key")
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = {*pii.KNOWN, *(a.upper() + b for a in letters for b in letters), *(f"E{a}{b}e" for a in letters for b in letters)}
    new = {name: surrogates.name(name) for name in names}
    assert len(set(new.values())) == len(names) and all(name != other for name, other in new.items())


def test_one_entity_in_several_spellings():
    """Made-up numbers and addresses."""
    surrogates = pii.Surrogates(b"made-up key")
    numbers = [surrogates.phone(n) for n in ("+1 202-555-0143", "+1 (202) 555-0143", "+1 202 555 0143")]
    assert len({re.sub(r"\D", "", n) for n in numbers}) == 1 and numbers[1][3] == "("
    assert surrogates.email("Jo.Doe@Example.com").lower() == surrogates.email("jo.doe@example.com")


def test_long_runs_of_letters_take_no_time():
    start = time.monotonic()
    text = "x" * 1_000_000 + " a@b "
    assert pii.replace_entities(text, pii.Surrogates(b"k")) == (text, 0)
    assert time.monotonic() - start < 10
