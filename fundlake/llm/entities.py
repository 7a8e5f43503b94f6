"""Detect PII and credentials in text using Spark's built-in regex functions.

A *mention* is a matched span of text. It consists of a preserved prefix (`lead`), such as a country code or
`password=`, and the surface form of an entity (`written`). The entity's `value` is the surface form with formatting
removed, so a card number is the same entity whether it is separated by spaces or by hyphens.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from fundlake.functions.text import normalize_text
from fundlake.llm.person_names import (
    FEMALE,
    FEMALE_SURNAME,
    FEMALE_SURNAME_ENDING,
    MALE,
    SURNAME,
    TITLES,
    given_names,
)

EMAIL = "email"
SECRET = "secret"
IPV4 = "ipv4"
IPV6 = "ipv6"
MAC = "mac_address"
IBAN = "iban"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
STREET = "street_address"
# Entity kinds normalized by keeping only uppercase letters and digits.
_DIGIT_GROUPED_KINDS = (IBAN, CARD, NATIONAL_ID, PHONE)
# Entity kinds compared case-insensitively.
_CASE_INSENSITIVE_KINDS = (EMAIL, IPV6, MAC)

# Street types. They follow the name in English, precede it in French and Spanish, and are suffixes in German.
_ENGLISH_STREETS = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Marg|Road|Rd|Street|St|Terrace"
_FRENCH_STREETS = "[Aa]llée|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Ii]mpasse|[Qq]uai|[Rr]ue"
_SPANISH_STREETS = "Avenida|Calle|Camino|Paseo|Plaza"
STREET_WORD = f"(?:{_ENGLISH_STREETS}|{_FRENCH_STREETS}|{_SPANISH_STREETS})"
STREET_SUFFIX = r"(?:allee|gasse|platz|straße|strasse|str\.|weg)"


class EntityPattern(NamedTuple):
    """Regex fragments for one format of an entity kind. They must not contain capturing groups.

    `context` is a lookahead at the end of the mention and is not part of the match.
    """

    kind: str
    lead: str
    written: str
    context: str = ""


_ALNUM = r"\p{L}\p{M}\p{N}"
# The first lookbehind is implied by the second, but is several times faster and rejects most positions.
_START = f"(?<![a-z])(?<![{_ALNUM}])"
_END = f"(?![{_ALNUM}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_LOCAL_PHONE = r"\(\d{2,4}\) ?\d{3,4}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
_NAME_WORD = r"(?:(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?|[\x{900}-\x{963}]+)"
_STREET_NAME = (
    rf"(?:(?:de[ls]?|du|l[aeo]s?) ){{0,2}}{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
)
# A house number must not be part of a longer number or an email address.
_LEADING_NUMBER = r"(?=\d)(?<!\d[.,:])\d{1,5}[A-Za-z]?,?"
_TRAILING_NUMBER = r"\d{1,3}[a-z]?(?![.,:-]\d|@)"
_BASE64 = "[A-Za-z0-9+/]"
# Skip passwords already masked with asterisks, since a surrogate would have nothing to replace.
_URL_PASSWORD = r"(?=[^\s/@]{0,127}[A-Za-z0-9])[^\s/@]{3,128}+"
_SECRET_NAMES = "(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
# Colons also appear in prose, so a value after a colon must be quoted or contain a digit.
_ASSIGNMENT_OPERATOR = r"""["']?\h*(?:=\h*["']?|:\h*(?:["']|(?=[^\s"']*\d)))"""

# Ordered by precedence: the first matching pattern is used.
ENTITY_PATTERNS = (
    EntityPattern(
        EMAIL,
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,127}}+@(?:[{_ALNUM}-]{{1,63}}\.){{1,8}}[\p{{L}}\p{{M}}]{{2,24}}",
    ),
    EntityPattern(SECRET, "AKIA|ASIA", "[A-Z0-9]{16}"),
    EntityPattern(
        SECRET,
        "AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-",
        r"(?=[\w-]*\d)[\w-]{20,}",
    ),
    EntityPattern(SECRET, "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    EntityPattern(SECRET, "Bearer (?!eyJ)", r"(?=[\w.~+/-]*\d)[\w.~+/-]{19,}\w"),
    EntityPattern(
        SECRET,
        r"PRIVATE KEY-----(?:\s|\\n)++",
        rf"{_BASE64}{{16,}}+(?:(?:\r?\n|\\n) *+{_BASE64}++)*+",
    ),
    EntityPattern(
        SECRET, r"[a-z][a-z0-9+]{1,15}+://[^\s:/@\[]{0,64}+:", _URL_PASSWORD, "(?=@)"
    ),
    EntityPattern(
        SECRET, _SECRET_NAMES + _ASSIGNMENT_OPERATOR, rf"""[^\s"']{{5,}}[{_ALNUM}]"""
    ),
    EntityPattern(
        IBAN,
        "",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
    ),
    EntityPattern(IPV4, "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        IPV6,
        "",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
    ),
    EntityPattern(
        MAC, "", r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})"
    ),
    EntityPattern(
        CARD,
        "",
        r"(?=\d)(?<!\d\.)(?:\d{15,16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern(NATIONAL_ID, "", r"\d{3}-\d{2}-\d{4}|[A-Z]{5}\d{4}[A-Z]"),
    EntityPattern(
        PHONE,
        r"\+\d{1,3}[ .-]",
        rf"{_LOCAL_PHONE}|\(?\d(?:[ .()-]{{0,2}}\d){{6,11}}(?!\.\d)",
    ),
    EntityPattern(PHONE, r"\+\d", r"\d{8,14}"),
    EntityPattern(PHONE, "", _LOCAL_PHONE),
    EntityPattern(
        STREET, "", rf"{_LEADING_NUMBER} (?:{_NAME_WORD} ){{1,3}}(?:{_ENGLISH_STREETS})"
    ),
    EntityPattern(
        STREET,
        "",
        rf"{_LEADING_NUMBER} (?:{_FRENCH_STREETS}) {_STREET_NAME}",
        f"(?![{_ALNUM}._%+-]*+@)",
    ),
    EntityPattern(
        STREET, "", rf"(?:{_SPANISH_STREETS}) {_STREET_NAME},? {_TRAILING_NUMBER}"
    ),
    EntityPattern(
        STREET, "", rf"\p{{Lu}}\p{{Ll}}{{2,30}}{STREET_SUFFIX} {_TRAILING_NUMBER}"
    ),
)


def _regex_alternation(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


# No pattern starts with a lowercase word followed by another word, so skip those positions early.
_PLAIN_WORD_GUARD = r"(?!\p{Ll}*+[.,]?\s\p{L})"
_ANY_ENTITY_PATTERN = _PLAIN_WORD_GUARD + _regex_alternation(
    f"(?:{pattern.lead})(?:{pattern.written}){pattern.context}"
    for pattern in ENTITY_PATTERNS
)
_TITLES = " ".join(TITLES.values()).split()
_GIVEN_NAMES = given_names(FEMALE) + given_names(MALE)
_TITLE = _regex_alternation(_TITLES)
_GIVEN = _regex_alternation(_GIVEN_NAMES)
# Only try the long alternations where neither of two consecutive words starts with a lowercase ASCII letter.
_PERSON = (
    rf"(?![ -@a-z])(?=\S{{1,30}}+ [^a-z]){_START}"
    rf"(?:(?:{_TITLE}\.? ){{1,3}}(?:{_NAME_WORD} )?|(?:{_GIVEN} ){{1,2}}(?:\p{{Lu}}\. )?){_NAME_WORD}{_END}"
)


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of the person names in `text` as (`value`, `kind`) structs.

    A name is a title or a known given name followed by capitalized words, the last of which is the surname. The
    gender of an unknown given name is inferred from its title.
    """

    def parse_name(full_name: Column) -> Column:
        def classify_word(word: Column) -> Column:
            given_name_cases = [
                when(word.rlike(f"^{_regex_alternation(given_names(kind))}$"), kind)
                for kind in (FEMALE, MALE)
            ]
            surname_kind = when(
                word.rlike(FEMALE_SURNAME_ENDING), FEMALE_SURNAME
            ).otherwise(SURNAME)
            title_cases = [
                when(
                    full_name.rlike(f"^{_regex_alternation(titles.split())}[. ]"), kind
                )
                for kind, titles in TITLES.items()
            ]
            kind = coalesce(
                *given_name_cases,
                when(full_name.endswith(word), surname_kind),
                *title_cases,
                surname_kind,
            )
            return struct(word.alias("value"), kind.alias("kind"))

        words = regexp_extract_all(
            full_name, lit(f"{_START}(?!{_TITLE}{_END}){_NAME_WORD}"), 0
        )
        return transform(words, classify_word)

    full_names = array_distinct(regexp_extract_all(text, lit(_PERSON), 0))
    return array_distinct(flatten(transform(full_names, parse_name)))


def mention_pattern(name_words: Column) -> Column:
    """Build a per-row regex matching any entity pattern or any occurrence of a word from `extract_name_words`."""
    name_alternatives = sort_array(
        transform(name_words, lambda word: concat(lit("|"), word["value"])), asc=False
    )
    return concat(
        lit(f"{_START}(?:{_ANY_ENTITY_PATTERN}"),
        array_join(name_alternatives, ""),
        lit(f"){_END}"),
    )


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each `mention` into `lead`, `written`, `value` and `kind` columns. `kind` is null for name words."""
    mention = col("mention")
    kind = col("kind")
    surface_form = col("written")

    def match_pattern(pattern: EntityPattern) -> Column:
        anchored_regex = rf"^({pattern.lead})(?:{pattern.written})\z"
        fields = [
            lit(pattern.kind).alias("kind"),
            regexp_extract(mention, anchored_regex, 1).alias("lead"),
        ]
        return when(mention.rlike(anchored_regex), struct(*fields))

    value = (
        when(
            kind.isin(*_DIGIT_GROUPED_KINDS),
            regexp_replace(surface_form, "[^A-Z0-9]", ""),
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), normalize_text(surface_form))
        .otherwise(surface_form)
    )
    return (
        mentions.withColumn("shape", coalesce(*map(match_pattern, ENTITY_PATTERNS)))
        .withColumns(
            {"kind": col("shape.kind"), "lead": coalesce("shape.lead", lit(""))}
        )
        .withColumn("written", substr(mention, length("lead") + 1))
        .withColumn("value", value)
        .drop("shape")
    )


def rewrite_mention(surrogate: Column) -> Column:
    """Substitute `surrogate` into a mention from `parse_mentions`, preserving its prefix, separators and case."""
    kind = col("kind")
    surface_form = col("written")
    with_separators = interleave(split(surface_form, "[A-Z0-9]"), split(surrogate, ""))
    is_uppercase = (
        kind.isin(*_CASE_INSENSITIVE_KINDS)
        & ~surface_form.rlike(r"\p{Ll}")
        & surface_form.rlike(r"\p{Lu}")
    )
    # Translate "i" first: under a Turkish JVM locale, `upper` could produce a dotted capital I.
    uppercased = upper(translate(surrogate, "i", "I"))
    return concat(
        "lead",
        when(kind.isin(*_DIGIT_GROUPED_KINDS), with_separators)
        .when(is_uppercase, uppercased)
        .otherwise(surrogate),
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with `left`."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")
