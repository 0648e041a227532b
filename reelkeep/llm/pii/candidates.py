"""Extract candidate PII spans and compute their format and context features.

Each generator returns the leftmost non-overlapping matches of one regex, and spans from different
generators may overlap. The patterns use possessive quantifiers and match only from the start of a
character run, so they run in linear time without stack growth, even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from reelkeep.llm.expressions import prefix_scan

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARACTERS = 40

# Keywords that typically precede each PII type, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e?-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|server|address|connected|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "t[eé]l|(?:t[eé]l[eé])?phone|telefon|teléfono|call|mobile|móvil|cell|fax|handy",
    "national_id": "ssn|social security|taxpayer|tax id|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|password|passwd|pwd|bearer|passwort|passe|contraseña",
}
# Keywords that typically precede a non-PII number or code.
_NON_PII_KEYWORDS = (
    "order|invoice|ref|reference|serial|part|item|sku|model|isbn|doi|tracking|ticket|version|build"
    "|commit|sha|md5|hash|checksum|uuid|total|price|population|pages|date"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII type. Matches that pass the ``proof`` validator are PII in any context.

    Every match contains at least one character in ``needs``, so texts with none are skipped.
    """

    kind: str
    pattern: str
    needs: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        term = digit.cast("int") * (1 + position % 2)
        return term - when(term > 9, 9).otherwise(0)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


_DIGITS = "0123456789"
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGITS, _is_ipv4),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _DIGITS, _is_card),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone),
    # An obfuscated address such as "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART_PATTERN
        + r"(?i) ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        "[(",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])", ":"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?)?[0-9]{2,12}+(?:[ ./-][0-9]{2,8}+){0,4}+",
        _DIGITS,
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])", _DIGITS
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?\b", _DIGITS
    ),
    # A long API-key-like token containing a digit, and the right-hand side of any assignment.
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}", _DIGITS
    ),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+""", "=:"),
)

# Numbers of up to six digits are too short to be PII; other patterns imply their own minimum length.
_SHORT_NUMBER_PATTERN = r"^(?:[ ()/-]*+[0-9]){1,6}$"


def find_candidates(text: Column) -> Column:
    """Return an array of the candidate PII spans in ``text``.

    Each struct has ``generator`` and ``kind`` indexes, ``start`` and exclusive ``end`` offsets in
    code points, a ``proven`` flag (passed format validation), and an array of numeric ``features``.
    """
    prefilters = {
        required_chars: reduce(or_, map(text.contains, required_chars))
        for required_chars in {generator.needs for generator in CANDIDATE_GENERATORS}
    }
    searches = array(
        *(
            when(
                prefilters[generator.needs],
                struct(
                    lit(i).alias("generator"),
                    lit(PII_TYPES.index(generator.kind)).alias("kind"),
                    regexp_extract_all(text, lit(generator.pattern), 0).alias("values"),
                    split(text, generator.pattern).alias("gaps"),
                ),
            )
            for i, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )
    matched_searches = F.filter(searches, lambda search: size(search["values"]) > 0)
    matches = flatten(transform(matched_searches, _locate_matches))
    filtered_matches = F.filter(
        matches, lambda match: ~match["value"].rlike(_SHORT_NUMBER_PATTERN)
    )
    return transform(filtered_matches, _describe)


def _locate_matches(search: Column) -> Column:
    """Derive each match's end offset and surrounding context from the gaps between matches."""
    values, gaps = search["values"], search["gaps"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(
        prefix_scan(segment_lengths, lambda acc, x: acc + x),
        lambda end, i: struct(
            search["generator"].alias("generator"),
            search["kind"].alias("kind"),
            end.alias("end"),
            values[i].alias("value"),
            substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                "before"
            ),
            substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
        ),
    )


def _describe(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,16}}\z"
        )

    validations = (
        when(match["generator"] == i, generator.proof(value))
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.proof
    )
    keyword_checks = (
        when(match["kind"] == i, is_preceded_by(_CONTEXT_KEYWORDS[k]))
        for i, k in enumerate(PII_TYPES)
    )
    features = (
        match["generator"],
        length(value),
        count("[0-9]"),
        count("[0-9]+"),
        count("[a-z]"),
        count("[A-Z]"),
        count("[g-zG-Z]"),
        count("[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]"),
        *map(count, (" ", "-", r"\.", "/", ":", r"\(")),
        length(regexp_extract(value, "^[0-9]*+", 0)),
        value.startswith("0"),
        value.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d)"
        ),
        value.rlike(r"^\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}$"),
        coalesce(*keyword_checks),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\w/#$€£]|[0-9)][ ,.-])\z"),
        after.rlike(r"^(?:[\w/(]|[ ,.:-][0-9])"),
        after.rlike(r"(?i)^ ?(?:€|(?:usd|eur|km|kg|bytes|people|units)\b)"),
    )
    return struct(
        match["generator"].alias("generator"),
        match["kind"].alias("kind"),
        (match["end"] - length(value)).alias("start"),
        match["end"].alias("end"),
        coalesce(*validations, lit(False)).alias("proven"),
        array(*(feature.cast("int") for feature in features)).alias("features"),
    )
