"""PII type definitions: detection patterns, normalization and surrogate generation.

A *mention* is an occurrence of PII in the text. Its *value* is the normalized form shared by all
mentions of the same entity, such as the digits of a card number. A *surrogate* is a synthetic value
of the same type, formatted to match each mention that it replaces.
"""

from __future__ import annotations

import hmac
import json
from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    from_json,
    initcap,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from ledgerflow.functions.logic import first_matching_label, record
from ledgerflow.llm.cleaning import pii_names as names
from ledgerflow.llm.common.columns import array_sum, evaluate_once

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
# A number must not be part of a longer one, such as a version or a decimal fraction.
NUMBER_PATTERN_TEMPLATE = r"(?<!\d[.-])(?:{})(?![.-]\d)"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
NAME = r"(?=[\p{IsLatin}\p{IsCyrillic}])\p{Lu}(?:['’]\p{Lu})?\p{L}{1,30}+(?:-\p{Lu}\p{L}{1,30}+)?"
GIVEN_NAME_PATTERN = "|".join(
    f"{name}|{name.upper()}" for group in names.GIVEN_NAMES.values() for name in group
)
TITLE_PATTERN = "|".join(names.TITLES)
# A title or a known given name, followed by one or two capitalized words. Group 1 captures the names.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){WORD_START}"
    rf"(?:(?:{TITLE_PATTERN})\.? (?!(?:{TITLE_PATTERN}){WORD_END})|(?=(?:{GIVEN_NAME_PATTERN}) {NAME}))"
    rf"({NAME}(?: {NAME}){{0,2}}){WORD_END}"
)
# Cheaper prefilter for PERSON_PATTERN: every match contains this space after a title or given name.
PERSON_CUE_PATTERN = rf" (?=\p{{Lu}})(?<=(?=\p{{Lu}}){WORD_START}(?:{TITLE_PATTERN}|{GIVEN_NAME_PATTERN})\.? )"


@dataclass(frozen=True)
class KeyedRandom:
    """Pseudorandom source that is reproducible only with ``key``. Each ``attempt`` reseeds it."""

    key: str
    attempt: int

    def noise(self, value: Column) -> Column:
        return sha2(
            concat(lit(f"{self.key}/{self.attempt}/"), value, lit(self.key)), 256
        )

    def scramble(
        self, value: Column, get_alphabet: Callable[[Column], Column]
    ) -> Column:
        """Replace each character with a pseudorandom one from ``get_alphabet(char)``."""
        return evaluate_once(
            self.noise(value),
            lambda seed: _spell(
                value,
                lambda char, index: _pick_random_char(get_alphabet(char), seed, index),
            ),
        )

    @property
    def padding(self) -> int:
        """Extra surrogate length. Repeated collisions mean that short surrogates are running out."""
        return self.attempt // 2


@dataclass(frozen=True)
class PiiKind:
    name: str
    pattern: str
    value: Callable[[Column], Column]
    invent: Callable[[Column, KeyedRandom], Column]
    write: Callable[[Column, Column], Column]
    # Pattern for the context that must precede a mention. The context is not replaced.
    context: str = ""


def _prefix(text: Column, length: int) -> Column:
    return substring(text, 1, length)


def _pick_random_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return substr(alphabet, pmod(F.hash(seed, index), F.length(alphabet)) + 1, lit(1))


def _spell(text: Column, map_char: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(regexp_extract_all(text, lit("."), 0), map_char), "")


def _alphabet_for_char(char: Column) -> Column:
    """Return the alphabet matching ``char``: digits, same-script vowels or consonants, or else itself."""
    lower = F.lower(char)
    alphabets = {
        digits: lower.rlike(r"\p{N}"),
        names.CYRILLIC_VOWELS: lower.rlike("[аеёиоуыэюя]"),
        names.CYRILLIC_CONSONANTS: lower.rlike(r"\p{IsCyrillic}"),
        names.LATIN_VOWELS: lower.rlike("[aeiouà-æè-ïò-öù-ü]"),
        names.LATIN_CONSONANTS: lower.rlike(r"\p{L}"),
    }
    alphabet = first_matching_label(alphabets, char)
    return when(lower == char, alphabet).otherwise(upper(alphabet))


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _match_case(mention: Column, surrogate: Column) -> Column:
    """Uppercase the surrogate at the positions where the mention is uppercase."""

    def apply_case(char: Column, index: Column) -> Column:
        is_upper = substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper | ~mention.rlike(r"\p{Ll}"), upper(char)).otherwise(char)

    return _spell(surrogate, apply_case)


def _match_name_case(mention: Column, surrogate: Column) -> Column:
    return when(mention.rlike(r"\p{Ll}"), initcap(surrogate)).otherwise(
        upper(surrogate)
    )


def _keep_surrogate_format(mention: Column, surrogate: Column) -> Column:
    return surrogate


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's trailing letters and digits with the surrogate, preserving the rest."""

    def prepend_char(acc: Column, char: Column) -> Column:
        n_consumed = (char.rlike(r"\w") & (acc.left > 0)).cast("int")
        output_char = when(
            n_consumed == 1, substr(surrogate, acc.left, lit(1))
        ).otherwise(char)
        return record(text=concat(output_char, acc.text), left=acc.left - n_consumed)

    initial = record(text="", left=F.length(surrogate)).cast(
        "struct<text: string, left: int>"
    )
    return aggregate(reverse(split(mention, "")), initial, prepend_char)["text"]


def _generate_email(value: Column, dice: KeyedRandom) -> Column:
    """Generate an email address, preserving only the punctuation and the top-level domain."""
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    scrambled = dice.scramble(
        concat(repeat(_prefix(value, 1), dice.padding), value), _alphabet_for_char
    )
    return concat(regexp_replace(scrambled, r"\.[^.]+$", ""), tld)


def _generate_secret(value: Column, dice: KeyedRandom) -> Column:
    def get_alphabet(char: Column) -> Column:
        hex_alphabets = {
            digits + "abcdef": value.rlike("^[0-9a-f]+$"),
            digits + "ABCDEF": value.rlike("^[0-9A-F]+$"),
        }
        return first_matching_label(hex_alphabets, _alphabet_for_char(char))

    return dice.scramble(value, get_alphabet)


def _generate_iban(value: Column, dice: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        rearranged = split(concat(account, _prefix(value, 2), lit("00")), "")
        check_digits = 98 - aggregate(rearranged, lit(0), update_mod97)
        return concat(
            _prefix(value, 2), lpad(check_digits.cast("string"), 2, "0"), account
        )

    return evaluate_once(
        substr(dice.scramble(value, _alphabet_for_char), lit(5)), build_iban
    )


def _generate_ip_address(value: Column, dice: KeyedRandom) -> Column:
    """Generate a unicast address: the first octet is at most 223, and no octet is 0 or 255."""
    seed = dice.noise(value)
    octet_limits = (223, 254, 254, 254)
    octets = (
        pmod(F.hash(seed, lit(index)), limit) + 1
        for index, limit in enumerate(octet_limits)
    )
    return concat_ws(".", *octets)


def _generate_card_number(value: Column, dice: KeyedRandom) -> Column:
    """Generate a card number, preserving the first digit (the card network) and Luhn validity."""

    def compute_luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            weighted = digit.cast("int") * (index % 2 + 1)
            return weighted - when(weighted > 9, 9).otherwise(0)

        return array_sum(transform(reverse(split(number, "")), weight_digit))

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            compute_luhn_sum(value) - compute_luhn_sum(concat(payload, lit("0"))), 10
        )
        return concat(payload, check_digit.cast("string"))

    middle_digits = substr(
        dice.scramble(value, _alphabet_for_char), lit(2), F.length(value) - 2
    )
    return evaluate_once(concat(_prefix(value, 1), middle_digits), append_check_digit)


def _generate_number(value: Column, dice: KeyedRandom) -> Column:
    """Generate a number, keeping a leading zero (e.g. a trunk prefix) or else starting with 2-8."""
    leading_digits = when(value.startswith("0"), "0").otherwise("2345678")
    first_digit = _pick_random_char(leading_digits, dice.noise(value), lit(-1))
    return concat(first_digit, substr(dice.scramble(value, _alphabet_for_char), lit(2)))


def _generate_given_name(value: Column, dice: KeyedRandom) -> Column:
    """Return the next name of the same script and gender in a key-dependent cyclic order."""
    successors = {}
    for group in names.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, group),
            key=lambda name: hmac.digest(dice.key.encode(), name.encode(), "sha256"),
        )
        successors.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return from_json(lit(json.dumps(successors)), "map<string, string>")[value]


def _generate_name(value: Column, dice: KeyedRandom) -> Column:
    """Generate a new stem and keep the gendered suffix. Relatives' surnames still share a stem."""
    suffix_pattern = rf"(?<=..)(?:{'|'.join(names.GENDERED_ENDINGS)})$"
    syllable = when(value.rlike(r"\p{IsCyrillic}"), "ба").otherwise("ba")
    template = concat(repeat(syllable, 2 + dice.padding), _prefix(syllable, 1))
    stem = evaluate_once(
        dice.noise(regexp_replace(value, suffix_pattern, "")),
        lambda seed: _spell(
            template,
            lambda char, index: _pick_random_char(
                _alphabet_for_char(char), seed, index
            ),
        ),
    )
    return concat(stem, regexp_extract(value, suffix_pattern, 0))


# PII types that are detected by their format, in order of precedence.
FORMATTED_KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        F.lower,
        _generate_email,
        _match_case,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z]{4})?(?: ?\d[A-Z\d]{3}){2,7}(?: ?\d{1,3})?",
        lambda mention: regexp_replace(mention, " ", ""),
        _generate_iban,
        _match_format,
    ),
    PiiKind(
        "ip_address",
        NUMBER_PATTERN_TEMPLATE.format(rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}"),
        lambda mention: regexp_replace(mention, r"\b0+(?=\d)", ""),
        _generate_ip_address,
        _keep_surrogate_format,
    ),
    PiiKind(
        "card",
        NUMBER_PATTERN_TEMPLATE.format(
            r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _extract_digits,
        _generate_card_number,
        _match_format,
    ),
    PiiKind(
        "ssn",
        NUMBER_PATTERN_TEMPLATE.format(r"\d{3}-\d{2}-\d{4}"),
        _extract_digits,
        _generate_number,
        _match_format,
    ),
    PiiKind(
        "phone",
        NUMBER_PATTERN_TEMPLATE.format(
            r"(?:\+\d{1,3} ?)?\(\d{2,5}\) ?\d{3,4}[ .-]?\d{2}[ -]?\d{2}"
            r"|\+\d(?:[ .-]?\d){7,14}"
            r"|(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}"
        ),
        # Use the last ten digits, which are the same with and without a country code.
        lambda mention: right(_extract_digits(mention), lit(10)),
        _generate_number,
        _match_format,
    ),
    PiiKind(
        "secret",
        r"(?=[\w+/-]{0,255}\d)[\w+/-]{16,256}+",
        lambda mention: mention,
        _generate_secret,
        _keep_surrogate_format,
        context=r"""(?=[\w+/-]{16})(?<=(?i:key|password|secret|token)["']? ?[=:] ?["']?)""",
    ),
)
GIVEN_NAME_KIND = PiiKind(
    "given_name", GIVEN_NAME_PATTERN, F.lower, _generate_given_name, _match_name_case
)
PII_KINDS = (
    *FORMATTED_KINDS,
    GIVEN_NAME_KIND,
    PiiKind("name", NAME, F.lower, _generate_name, _match_name_case),
)
