"""Column expressions that generate format-preserving surrogate values for entities.

All randomness comes from a seed, the HMAC of the entity and the attempt number. Surrogates are therefore
deterministic for a given key, and reveal only the entity's format to anyone without that key.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    floor,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from fundlake.llm.entities import (
    CARD,
    EMAIL,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    STREET,
    STREET_SUFFIX,
    STREET_WORD,
)
from fundlake.llm.person_names import (
    FEMALE,
    FEMALE_SURNAME,
    MALE,
    SCRIPT_LEXICONS,
    SURNAME,
    ScriptLexicon,
)

# After this many consecutive collisions a format is considered saturated, and surrogates grow by one position.
ATTEMPTS_PER_LENGTH = 6


def _char_range(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


# Replacement alphabet for each character class. The first match applies, and unmatched characters are unchanged.
_ALPHABETS = {
    r"\p{N}": string.digits,
    r"[\p{IsCyrillic}&&\p{Ll}]": _char_range(0x430, 0x44F),
    r"[\p{IsCyrillic}&&\p{Lu}]": _char_range(0x410, 0x42F),
    r"[\p{IsGreek}&&\p{Ll}]": _char_range(0x3B1, 0x3C9),
    r"[\p{IsGreek}&&\p{Lu}]": _char_range(0x391, 0x3A1),
    r"[\p{IsHebrew}&&\p{L}]": _char_range(0x5D0, 0x5EA),
    r"[\p{IsArabic}&&\p{L}]": _char_range(0x627, 0x63A),
    r"[\p{IsDevanagari}&&\p{L}]": _char_range(0x915, 0x928),
    r"\p{IsHan}": _char_range(0x4E00, 0x4EFF),
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
_HEX_ALPHABETS = {"[0-9]": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _seeded_int(limit: Column, seed: Column, index: Column) -> Column:
    """Return a pseudorandom integer in [0, `limit`), independent for each `index`."""
    return pmod(xxhash64(index, seed), limit).cast("int")


def _choose_word(words: str, seed: Column, index: Column) -> Column:
    return split(lit(words), " ")[_seeded_int(lit(len(words.split())), seed, index)]


def _substitute_chars(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each digit and letter with a pseudorandom one of the same script and case."""

    def get_alphabet(char: Column) -> Column:
        return coalesce(
            *[
                when(char.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ],
            char,
        )

    def choose_char(alphabet: Column, index: Column) -> Column:
        return substr(
            alphabet,
            _seeded_int(greatest(length(alphabet), lit(1)), seed, index) + 1,
            lit(1),
        )

    return array_join(
        transform(transform(split(text, ""), get_alphabet), choose_char), ""
    )


def _base36_values(text: Column) -> Column:
    """Map digits to 0-9 and uppercase letters to 10-35."""
    symbols = lit(string.digits + string.ascii_uppercase)
    return transform(split(text, ""), lambda char: position(char, symbols) - 1)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(_base36_values(reverse(number)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _card_surrogate(number: Column, scrambled: Column) -> Column:
    """Generate a card number on the same network that passes the Luhn check if and only if the original does."""
    payload = concat(left(number, lit(1)), substr(scrambled, lit(3)))
    check_digit = pmod(
        _luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _iban_surrogate(iban: Column, scrambled: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(iban, lit(2))
    account = substr(scrambled, lit(5))
    remainder = aggregate(
        _base36_values(concat(account, country, lit("00"))),
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _ipv4_surrogate(address: Column, seed: Column, is_saturated: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless that format is saturated."""

    def replace_octet(octet: Column, index: Column) -> Column:
        num_digits = length(octet)
        low = (
            when(is_saturated | (num_digits == 1), 1)
            .when(num_digits == 2, 10)
            .otherwise(100)
        )
        high = (
            when(is_saturated | (num_digits == 3), 255)
            .when(num_digits == 2, 100)
            .otherwise(10)
        )
        return (low + _seeded_int(high - low, seed, index)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _email_surrogate(address: Column, scrambled: Column, key: bytes) -> Column:
    """Generate an email address with the same top-level domain. Equal domains map to the same surrogate domain."""
    domain = substring_index(address, "@", -1)
    tld = substring_index(address, ".", -1)
    domain_prefix = left(domain, length(domain) - length(tld))
    local_part = substring_index(scrambled, "@", 1)
    return concat(
        local_part,
        lit("@"),
        _substitute_chars(domain_prefix, hmac_sha256(key, domain)),
        tld,
    )


def _name_surrogate(
    word: Column, kind: Column, seed: Column, extra_len: Column
) -> Column:
    """Generate a name of the same script and gender: a common given name if available, otherwise a synthetic one."""

    def choose_by_kind(choices: dict[str, str]) -> Column:
        return coalesce(
            *[
                when(kind == name, _choose_word(words, seed, lit(-1)))
                for name, words in choices.items()
            ]
        )

    def build_name(lexicon: ScriptLexicon) -> Column:
        placeholders = array_repeat(lit(0), extra_len)
        infix = array_join(
            transform(
                placeholders, lambda _, index: _choose_word(lexicon.links, seed, index)
            ),
            "",
        )
        synthetic = concat_ws(
            "",
            _choose_word(lexicon.stems, seed, lit(-2)),
            infix,
            choose_by_kind(lexicon.endings),
        )
        return coalesce(when(extra_len == 0, choose_by_kind(lexicon.given)), synthetic)

    default, *others = SCRIPT_LEXICONS
    return coalesce(
        *[when(word.rlike(lexicon.letters), build_name(lexicon)) for lexicon in others],
        build_name(default),
    )


def _street_surrogate(address: Column, seed: Column, extra_len: Column) -> Column:
    """Replace the house number and street name, preserving the street type."""

    def replace_word(word: Column, index: Column) -> Column:
        word_seed = concat_ws(":", seed, index)
        number = regexp_replace(
            _substitute_chars(concat(repeat(lit("0"), extra_len), word), word_seed),
            "^0",
            "1",
        )
        suffix = regexp_extract(word, f"{STREET_SUFFIX}?,?$", 0)
        name = concat(_name_surrogate(word, lit(SURNAME), word_seed, extra_len), suffix)
        return (
            when(word.rlike(r"^\d"), number)
            .when(word.rlike(rf"^\p{{Ll}}|^{STREET_WORD}$"), word)
            .otherwise(name)
        )

    return array_join(transform(split(address, " "), replace_word), " ")


def generate_surrogate(
    kind: Column, value: Column, attempt: Column, seed: Column, key: bytes
) -> Column:
    """Generate a candidate of the entity's kind and format. `seed` must be the `hmac_sha256` of attempt and value."""
    extra_len = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    pad_len = when(kind.isin(IBAN, IPV6, MAC), 0).otherwise(extra_len)
    padded = concat(repeat(regexp_extract(value, r"[\p{L}\p{N}]", 0), pad_len), value)
    scrambled = _substitute_chars(padded, seed)
    return (
        when(
            kind.isin(FEMALE, MALE, SURNAME, FEMALE_SURNAME),
            _name_surrogate(value, kind, seed, extra_len),
        )
        .when(kind == STREET, _street_surrogate(value, seed, extra_len))
        .when(kind == EMAIL, _email_surrogate(value, scrambled, key))
        .when(kind == IPV4, _ipv4_surrogate(value, seed, extra_len > 0))
        .when(kind == CARD, _card_surrogate(value, scrambled))
        .when(kind == IBAN, _iban_surrogate(value, scrambled))
        .when(
            value.rlike(r"^[\p{XDigit}:-]+$"),
            _substitute_chars(padded, seed, _HEX_ALPHABETS),
        )
        .otherwise(scrambled)
    )
