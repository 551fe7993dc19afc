"""Tests for PII replacement. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import re
from ipaddress import IPv4Address

import pytest

from ledgerflow.llm.cleaning.pii import assign_surrogates, replace_personal_data
from ledgerflow.llm.cleaning.pii_kinds import PERSON_PATTERN, PERSON_CUE_PATTERN
from ledgerflow.llm.cleaning.pii_names import GIVEN_NAMES, TITLES
from tests.helpers import LARGE_SCALE_CONF, assert_rows_equal, frame, settings
from tests.llm.corpora import (
    documents,
    has_conflicting_columns_intact,
    edge_case_documents,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

FORMATTED_PII = [
    "Jo.Doe7@mail.example.com",
    "иван@пример.рф",
    "+1 (415) 555-0123",
    "415.555.0123",
    "+44 20 7946 0958",
    "4111 1111 1111 1111",
    "4111111111111111",
    "5500-0000-0000-0005",
    "078-05-1120",
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
    'api_key = "Zx81kQp0Lm3Rt7Vw9Yb2"',
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "On 2024-12-31 at 10:45, 1,234,567 rows took 3.14159265358979323 s in version 1.2.3.4.5.",
    "Anna said that New York is @home, at 999.1.1.1 or commit 0cf1bbc67ab39b2ddebadc809bed189e.",
]
OTHER_PII_TEXTS = [
    "192.0.2.17",
    "Anna Smith met Mr. Smith . Later Anna left SMITH",
    "ANNA SMITH",
    "Иван Петров и Ольга Петрова",
    "Dr. İvan O'Neil-Day and Ms. İsabel",
    "+1 (415) 555-0123 192.0.2.17 4111111111111111",
]


def format_pattern(text):
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        ("[0-9]", "9"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def run_pii_replacement(spark, texts, secret):
    replaced_df = replace_personal_data(documents(spark, enumerate(texts)), secret)
    assert not uses_python_workers(replaced_df)
    return {texts[row.doc_id]: row.text for row in replaced_df.collect()}


@pytest.fixture(scope="module")
def rewritten(spark):
    return run_pii_replacement(
        spark, FORMATTED_PII + NON_PII_TEXTS + OTHER_PII_TEXTS, "first secret"
    )


@pytest.mark.parametrize("text", FORMATTED_PII)
def test_surrogate_differs_but_preserves_format_and_script(rewritten, text):
    assert rewritten[text] != text
    assert format_pattern(rewritten[text]) == format_pattern(text)


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_is_unchanged(rewritten, text):
    assert rewritten[text] == text


def test_surrogates_pass_type_specific_validation(rewritten):
    assert luhn_checksum(rewritten["4111111111111111"]) == 0
    assert (
        luhn_checksum(rewritten["5500-0000-0000-0005"])
        == luhn_checksum("5500-0000-0000-0005")
        != 0
    )
    assert IPv4Address(rewritten["192.0.2.17"]) != IPv4Address("192.0.2.17")
    iban = rewritten["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert iban.startswith("GB") and rewritten["+44 20 7946 0958"].startswith("+44 ")


def test_entity_gets_same_surrogate_across_formats(rewritten):
    assert (
        rewritten["4111 1111 1111 1111"].replace(" ", "")
        == rewritten["4111111111111111"]
    )
    digits = re.sub(r"\D", "", rewritten["+1 (415) 555-0123"])
    assert digits == "1" + rewritten["415.555.0123"].replace(".", "")
    adjacent_values = ["+1 (415) 555-0123", "192.0.2.17", "4111111111111111"]
    assert rewritten[" ".join(adjacent_values)] == " ".join(
        map(rewritten.get, adjacent_values)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    given, surname = rewritten[OTHER_PII_TEXTS[1]].split()[:2]
    assert rewritten[OTHER_PII_TEXTS[1]].startswith(
        f"{given} {surname} met Mr. {surname} . Later {given} "
    )
    assert rewritten["ANNA SMITH"] == f"{given} {surname}".upper()
    assert (
        given in set(GIVEN_NAMES["Latin", "female"]) - {"Anna"} and surname != "Smith"
    )

    male_given, male_surname, _, female_given, female_surname = rewritten[
        "Иван Петров и Ольга Петрова"
    ].split()
    assert (
        male_given in GIVEN_NAMES["Cyrillic", "male"]
        and female_given in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ов", male_surname)
        and female_surname == male_surname + "а" != "Петрова"
    )
    assert re.fullmatch(
        r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+ and Ms\. [A-Z][a-z]+",
        rewritten[OTHER_PII_TEXTS[4]],
    )


def test_surrogates_depend_on_secret_but_not_query_plan(spark, rewritten):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            run_pii_replacement(spark, FORMATTED_PII * 4, "first secret").items()
            <= rewritten.items()
        )
    assert (
        not run_pii_replacement(spark, FORMATTED_PII, "second secret").items()
        & rewritten.items()
    )


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    values = [f"{local}@{host}.cc" for local in "aeiou" for host in "aeiou"]
    entities_df = frame(
        spark, "kind string, value string", [("email", value) for value in values]
    )
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, "secret").collect()
    ]
    assert len(set(surrogates) - set(values)) == len(surrogates) == 25


def test_preserves_edge_case_rows_and_columns_and_replaces_all_pii_in_long_text(spark):
    long_text = " ".join(
        f"{generate_text(n, 30)} user{n}@example.com" for n in range(3000)
    )
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_documents(), *[(None, long_text)] * 2])
    )
    replaced_df = replace_personal_data(docs, "secret")
    assert_rows_equal(
        replaced_df.filter("n_replaced = 0").select("doc_id", "text"),
        edge_case_documents(),
    )
    first, second = replaced_df.filter("n_replaced = 3000").collect()
    assert (
        first == second
        and format_pattern(first.text) == format_pattern(long_text)
        and "example" not in first.text
    )
    assert has_conflicting_columns_intact(replaced_df)


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "secret").isEmpty()


def test_name_prefilter_matches_every_title_and_given_name(spark):
    given = [name for group in GIVEN_NAMES.values() for name in group]
    cues = [*given, *map(str.upper, given), *TITLES, *(f"{title}." for title in TITLES)]
    texts = [f"{prefix}{cue} Ёлкин" for cue in cues for prefix in ("", "To ", "😀")]
    docs = documents(spark, [*enumerate(texts), (None, "No one. Nobody Here")])
    for pattern in (PERSON_PATTERN, PERSON_CUE_PATTERN):
        assert_rows_equal(docs.filter(docs.text.rlike(pattern)), enumerate(texts))
