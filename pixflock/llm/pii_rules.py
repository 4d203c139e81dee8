"""PII detection rules: high-precision patterns, high-recall candidate patterns and weak labeling functions.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a character
run, so very long texts are scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


class RuleBasedKind(NamedTuple):
    """A PII type detected by ``pattern`` and validated by ``check``. Texts are prefiltered by the ``hint`` regex."""

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]


class CandidateKind(NamedTuple):
    """A PII type whose ``pattern`` yields candidates to classify. Texts are prefiltered by the ``hint`` regex."""

    name: str
    hint: str
    pattern: str


class Signal(NamedTuple):
    """A binary feature that fires when a candidate's ``field`` matches the pattern for its kind.

    Labeling functions have a ``vote`` of 1 (PII) or -1 (not PII). Signals with 0 are used only by the classifier.
    """

    name: str
    vote: int
    field: str
    patterns: Mapping[str, str]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def add_luhn_digit(total: Column, digit: Column) -> Column:
        return total + digit - when(digit > 9, 9).otherwise(0)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""),
        lambda digit, i: digit.cast("int") * (i % 2 + 1),
    )
    return length(_extract_digits(value)).between(16, 19) & (
        aggregate(weighted_digits, lit(0), add_luhn_digit) % 10 == 0
    )


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _ends_with_pattern(words: str) -> str:
    """Build a regex for text ending in one of ``words``, optionally followed by filler words and punctuation."""
    return rf"(?iu){_any_word_pattern(words)}(?:[ .]*+(?:is|ist|est|es|number|no|nr|at|on|me|us))*+\W{{0,4}}$"


def _starts_with_pattern(words: str) -> str:
    """Build a regex for text starting with one of ``words``, optionally preceded by punctuation."""
    return rf"(?iu)^\W{{0,3}}{_any_word_pattern(words)}"


HAS_DIGIT = "[0-9]"
HAS_MARK = "[0-9=:@]"
HAS_TWO_CAPITALS = r"\p{Lu}\p{Ll}++ \p{Lu}"

RULE_BASED_KINDS = (
    RuleBasedKind(
        "email",
        HAS_MARK,
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    RuleBasedKind(
        "ip",
        HAS_MARK,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: ~value.rlike(r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    RuleBasedKind("card", HAS_MARK, r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    RuleBasedKind(
        "phone",
        HAS_MARK,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# Gazetteers for English, German, French and Spanish text.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elizabeth Emily Emma Hans Isabel Jacques James
    Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Lukas Maria María Marie Mary Michael Miguel
    Monika Paul Peter Pierre Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer García González Hernández Hoffmann Johnson
    Jones Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith
    Taylor Wagner Weber Williams Wilson
"""
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NAME_STOPWORDS = """
    All Apache Bank City Commons Company Creative Das Der Die El General Inc La Le Les License Los New Public Saint
    San States Street The This United University
"""
NAME_LEFT_CONTEXT = "appelle ask attn author contact hallo heiße hello hi hola llamo name nom nombre regards signed thanks"
NAME_RIGHT_CONTEXT = "asked born dijo écrit escribió habite lives replied sagte said says schrieb told vive wohnt wrote"
# The street type follows the name in English, precedes it in French and Spanish, and is a suffix in German.
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
FRENCH_STREETS = "allée avenue boulevard chemin impasse place quai route rue"
SPANISH_STREETS = "avenida calle camino carrera paseo plaza"
GERMAN_STREETS = "allee damm gasse platz strasse straße ufer weg"
PARTICLES = "de del des du la las le les los"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
PLACEHOLDERS = "changeme dummy example placeholder redacted xxxx"

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_PART = rf"{_CAPITALISED}(?:-?{_CAPITALISED})?+"
_HOUSE_NUMBER = r"[0-9]{1,5}+[A-Za-z]?+(?![\w-]|[.,][0-9])"
_STREET_NAME = rf"(?:(?: {_any_word_pattern(PARTICLES)}){{0,2}}+ (?:[dl]['’])?+{_NAME_PART}){{1,4}}+"
_GERMAN_STREET = rf"(?iu:{'|'.join(GERMAN_STREETS.split())}|str\.)"
_ADDRESS_PATTERNS = (
    rf"{_HOUSE_NUMBER},?(?: bis)?+ (?iu:{_any_word_pattern(FRENCH_STREETS)}){_STREET_NAME}",
    rf"{_HOUSE_NUMBER},?(?: {_CAPITALISED}){{2,4}}+",
    rf"(?iu:{_any_word_pattern(SPANISH_STREETS)}){_STREET_NAME},? {_HOUSE_NUMBER}",
    rf"(?=\p{{Lu}})(?:{_CAPITALISED} |[\p{{L}}-]{{3,40}}?){_GERMAN_STREET} {_HOUSE_NUMBER}",
)
CANDIDATE_KINDS = (
    CandidateKind(
        "secret",
        HAS_MARK,
        r"""(?<=[=:] ?["']?)[^\s"'/=:][^\s"']{5,}+|(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+""",
    ),
    CandidateKind(
        "name",
        HAS_TWO_CAPITALS,
        rf"(?<!\p{{L}})(?=\p{{Lu}})(?!(?iu){_any_word_pattern(f'{TITLES} {NAME_LEFT_CONTEXT}')})"
        rf"{_NAME_PART}(?: {_NAME_PART}){{1,2}}+",
    ),
    CandidateKind(
        "address", HAS_DIGIT, rf"(?<![\p{{L}}\w.-])(?:{'|'.join(_ADDRESS_PATTERNS)})"
    ),
    CandidateKind(
        "local_phone",
        HAS_MARK,
        r"(?<![\w+.()/-])(?<![0-9)] )\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?!\w)",
    ),
    CandidateKind(
        "id_number",
        HAS_MARK,
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}|[0-9]{8}[A-Z])(?![\w-])",
    ),
)
_ALL_KINDS = [kind.name for kind in CANDIDATE_KINDS]
_CODE_KINDS = ["secret", "local_phone", "id_number"]
_TECHNICAL_TERMS = "build checksum commit digest hash invoice isbn md5 order revision serial sha sha1 sha256 sku version"

SIGNALS = (
    # Regex checks on the candidate value.
    Signal(
        "key_shape",
        1,
        "value",
        {"secret": r"^(?=(?:.*?[0-9][A-Za-z]){2}+)[\w+/=-]{16,}+$"},
    ),
    Signal(
        "number_shape",
        1,
        "value",
        {
            "local_phone": r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
            "id_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
        },
    ),
    Signal("plain_value", -1, "value", {"secret": r"^(?:\p{L}++|[0-9.,-]++)\W*+$"}),
    Signal(
        "date_or_amount",
        -1,
        "value",
        {
            "local_phone": r"^.{0,7}$|^(?:19|20)[0-9]{2}\W|^[0-9]{2}\W[0-9]{2}\W[0-9]{2,4}$"
            r"|^[0-9]++\.[0-9]++$|^[0-9]{2,3}(?:\.[0-9]{2,3}){2,3}$"
        },
    ),
    Signal(
        "one_character",
        -1,
        "value",
        dict.fromkeys(_CODE_KINDS, r"^\W?(\w)(?:\1|\W)*+$"),
    ),
    # Gazetteers.
    Signal("given_name", 1, "value", {"name": _any_word_pattern(GIVEN_NAMES) + " "}),
    Signal("family_name", 1, "value", {"name": " " + _any_word_pattern(FAMILY_NAMES)}),
    Signal("not_a_name", -1, "value", {"name": _any_word_pattern(NAME_STOPWORDS)}),
    Signal(
        "street_word",
        1,
        "value",
        {
            "address": rf"(?iu){_any_word_pattern(f'{STREET_WORDS} {FRENCH_STREETS} {SPANISH_STREETS}')}|{_GERMAN_STREET} [0-9]"
        },
    ),
    Signal(
        "key_prefix", 1, "value", {"secret": f"^(?:{'|'.join(KEY_PREFIXES.split())})"}
    ),
    Signal(
        "placeholder", -1, "value", {"secret": f"(?i){'|'.join(PLACEHOLDERS.split())}"}
    ),
    # Context words around the candidate.
    Signal(
        "personal_cue",
        1,
        "before",
        {
            "secret": _ends_with_pattern(
                "apikey bearer contraseña key passe passwd password passwort pwd secret token"
            ),
            "name": _ends_with_pattern(f"{TITLES} {NAME_LEFT_CONTEXT} met"),
            "address": _ends_with_pattern("address adresse anschrift dirección lives"),
            "local_phone": _ends_with_pattern(
                "call fax mobile phone tel tél telefon teléfono telephone téléphone"
            ),
            "id_number": _ends_with_pattern(
                "ausweis dni passport pasaporte passeport security ssn"
            ),
        },
    ),
    Signal(
        "later_cue",
        1,
        "after",
        {
            "name": _starts_with_pattern(NAME_RIGHT_CONTEXT),
            "address": r"^, (?:[0-9]{4,5} \p{Lu}|Apt|Suite)",
        },
    ),
    Signal(
        "technical_cue",
        -1,
        "before",
        dict.fromkeys(_CODE_KINDS, _ends_with_pattern(_TECHNICAL_TERMS)),
    ),
    Signal(
        "after_article",
        -1,
        "before",
        {
            "name": rf"(?i){_any_word_pattern('a an das der die el la le les los the')} $"
        },
    ),
    # Non-voting features, used only by the classifier.
    Signal("long", 0, "value", dict.fromkeys(_ALL_KINDS, "^.{20}")),
    Signal("has_digit", 0, "value", {"secret": HAS_DIGIT}),
    Signal("assigned", 0, "before", dict.fromkeys(_ALL_KINDS, r"""[=:] ?["']?$""")),
)
