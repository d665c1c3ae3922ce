"""Test PII pseudonymisation. All names, addresses, numbers, keys and credentials are synthetic."""

from __future__ import annotations

import ipaddress
import re
from itertools import pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from meterline.llm import queries
from meterline.llm.entities import Detector
from meterline.llm.names import COMMON_NAMES, get_script
from meterline.llm.pii import pseudonymise_pii
from meterline.llm.surrogates import SurrogateGenerator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    quick_settings,
)

KEY = "made-up key"
DETECTOR = Detector(COMMON_NAMES)
MAKER = SurrogateGenerator(KEY, COMMON_NAMES)

# (entity kind, text) pairs. Braces mark the span to be replaced.
STRUCTURED_PII_CASES = [
    ("email", "to <{Jo.Bloggs+1@mail.example.}org>."),
    ("email", "{почта@пример.}рф"),
    ("email", "{用户@例子.}测试"),
    ("phone", "+1 {(202) 555-0143}!"),
    ("phone", "call {202.555.0143}"),
    ("phone", "+44 {20 7946 0958}, or"),
    ("phone", "Tel. 0{30 1234567}"),
    ("card", "{4111 1111 1111 1111}"),
    ("card", "${0759539412582376}$"),
    ("ssn", "no. {900-12-3456}."),
    ("iban", "{DE02 1203 0000 0000 2020 51}"),
    ("ipv4", "at {192.0.2.17}."),
    ("ipv6", "[{2001:db8::8a2e:370}]"),
    ("hex_secret", 'token = "{00112233445566778899aabbccddeeff}"'),
    ("secret", "PASSWORD: {Tr0ub4dor-x}"),
    ("secret", 'key = "ghp_{MadeUpMadeUpMadeUp01}"'),
    ("secret", "postgres://admin:{madeUp2!}@db.example.org/shop"),
    ("secret", "eyJ{MadeUpMadeUpMadeUp.MadeUp0123.MadeUp4567}"),
    (
        "secret",
        "-----BEGIN PRIVATE KEY-----{\nMade+Up/01\nMadeUp==\n}-----END PRIVATE KEY-----",
    ),
    ("mac", "device {00:00:5e:00:53:af}."),
    ("address", "in {12 Example} Street"),
    ("address", "in {7 Old Example} Rd., near"),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    mentions = [
        mention
        for _, _, doc_mentions in DETECTOR.find(make_text_batch([text]))
        for mention in doc_mentions
    ]
    return [(kind, text[start:end]) for start, end, kind in mentions]


def extract_surrogates(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["replacements"]]


@pytest.mark.parametrize(("kind", "marked"), STRUCTURED_PII_CASES)
def test_entity_is_detected_and_surrogates_preserve_kind_and_format(kind, marked):
    prefix, value, suffix = re.split("[{}]", marked)
    assert extract_mentions(prefix + value + suffix) == [(kind, value)]
    entity = MAKER.entity(kind, value)
    for attempt in range(20):
        surrogate = MAKER.surrogate(entity, attempt, value)
        assert surrogate != value and re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", value
        )
        assert surrogate.isascii() == value.isascii()
        assert extract_mentions(prefix + surrogate + suffix) == [(kind, surrogate)]
    assert SurrogateGenerator("another key", COMMON_NAMES).entity(kind, value) != entity


def test_card_iban_and_ipv4_surrogates_are_valid():
    entities = [
        ("card", "4" * 16),
        ("iban", "GB00TEST" + "1" * 14),
        ("ipv4", "1.2.3.255"),
    ]
    for attempt in range(20):
        card, iban, address = (
            MAKER.candidate(MAKER.entity(*entity), attempt) for entity in entities
        )
        luhn_digits = "".join(
            str(int(digit) * (2 - i % 2)) for i, digit in enumerate(card)
        )
        assert card[0] == "4" and sum(map(int, luhn_digits)) % 10 == 0
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        assert ipaddress.ip_address(address)


def test_ignores_non_pii_numbers_and_capitalized_words():
    assert not extract_mentions(
        "On 2024-03-01 at 12:30:45, version 1.2.3.4.5 cost 1,234,567.89 or 3.1415926535897932. "
        "The Apache License 2.0; ISBN 978-3-16-148410-0; a @handle; the key: something. Mary sang."
    )


def test_detects_family_name_after_particles():
    mentions = extract_mentions("Maria de la Prueba met Mr. van Holt.")
    assert mentions == [
        ("female_name", "Maria"),
        ("family_name", "Prueba"),
        ("family_name", "Holt"),
    ]


@quick_settings
@given(
    st.lists(
        st.sampled_from(
            [*'"=: .', "key", "Mr. Holt", *(text for _, text in STRUCTURED_PII_CASES)]
        )
    )
)
@example(["key", "=", '"', "made-up/jo@example.org/12345678", '"'])
def test_mentions_do_not_overlap_for_concatenated_entities(fragments):
    for _, text, mentions in DETECTOR.find(
        make_text_batch([re.sub("[{}]", "", "".join(fragments))])
    ):
        assert all(earlier.end <= later.start for earlier, later in pairwise(mentions))
        for start, end, kind in mentions:
            assert MAKER.surrogate(
                MAKER.entity(kind, text[start:end]), 0, text[start:end]
            )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Holt met John Holt. Later MARY thanked Mr. Holt, and Dr. Stone threw a stone.",
        "Mrs. Zelda Holt saw Mary Quill. Stone walls.",
        "Ольга Тестова и Иван Тестов; Ελένη Δοκιμίου.",
    ]
    first, second, third = collect_sorted_by_id(
        pseudonymise_pii(make_documents_df(spark, texts), KEY)
    )
    mary, holt, john, _, _, _, stone = extract_surrogates(first)
    assert first["text"] == (
        f"{mary} {holt} met {john} {holt}. Later {mary.upper()} thanked Mr. {holt}, "
        f"and Dr. {stone} threw a stone."
    )
    zelda, _, _, quill = extract_surrogates(second)
    assert second["text"] == f"Mrs. {zelda} {holt} saw {mary} {quill}. Stone walls."
    olga, olga_surname, ivan, ivan_surname, eleni, eleni_surname = extract_surrogates(
        third
    )
    assert {mary, zelda, olga, eleni} < set(COMMON_NAMES.female)
    assert {john, ivan} < set(COMMON_NAMES.male)
    assert olga_surname == f"{ivan_surname}а" and eleni_surname.endswith("ου")
    assert [get_script(name[0]) for name in (olga, ivan, ivan_surname, eleni)] == [
        *["CYRILLIC"] * 3,
        "GREEK",
    ]
    surrogates = {
        mary,
        holt,
        john,
        stone,
        zelda,
        quill,
        olga,
        ivan,
        ivan_surname,
        eleni,
        eleni_surname,
    }
    assert len(surrogates) == 11 and not surrogates & set(
        re.findall(r"\w+", " ".join(texts))
    )


def test_resolves_surrogate_collisions_with_and_without_broadcast(spark):
    # Force collisions: the input uses a third of all IP addresses in this format and has
    # more family names than the surrogate pool.
    addresses = [".".join(str(n)) for n in range(1111, 4000) if "0" not in str(n)]
    family_names = [f"X{a}{b}" for a in "aeiou" for b in "bcdfghklmnp"]
    pairs = [(address, family_names[i % 55]) for i, address in enumerate(addresses * 2)]
    docs = make_documents_df(
        spark, [f"{address} Mr. {family_name}" for address, family_name in pairs]
    )
    rows = collect_sorted_by_id(pseudonymise_pii(docs, KEY))
    mapping = {
        pair
        for row, values in zip(rows, pairs)
        for pair in zip(values, extract_surrogates(row))
    }
    originals, surrogates = map(set, zip(*mapping))
    assert (
        len(mapping) == len(originals) == len(surrogates) == len(addresses) + 55
        and not originals & surrogates
    )
    assert (
        collect_sorted_by_id(
            pseudonymise_pii(docs.repartition(3), KEY, broadcast_entities=0)
        )
        == rows
    )


def test_surrogate_is_lengthened_when_format_is_exhausted():
    entity = MAKER.entity("ssn", "900-12-3456")
    assert re.fullmatch(
        r"\d{3}-\d{2}-\d{5,}", MAKER.surrogate(entity, 100, "900-12-3456")
    )


def test_phone_formats_share_surrogate_and_non_pii_text_is_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{'x ' * 50_000}+1 (202) 555-0143 or 202-555-0143 or +12025550143",
    ]
    *clean_rows, pii_row = collect_sorted_by_id(
        pseudonymise_pii(make_documents_df(spark, texts), KEY)
    )
    assert [(row["text"], row["replacements"]) for row in clean_rows] == [
        (t, []) for t in EDGE_CASE_TEXTS
    ]
    numbers = [re.sub(r"\D", "", number) for number in extract_surrogates(pii_row)]
    assert numbers == numbers[:1] * 3 and numbers[0] != "2025550143"


def test_replaces_all_pii_in_sample(spark, sample_dir, sample_docs):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-f]{16,}"
    )
    rows = collect_sorted_by_id(queries.surrogate_texts(spark, sample_dir))
    for row, doc in zip(rows, sample_docs, strict=True):
        values = pii_pattern.findall(doc["text"])
        assert row["n_replaced"] == len(values)
        assert not any(value in row["text"] for value in values)
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", doc["text"])
