"""Candidate PII patterns and the labeling functions that vote on them using regexes, gazetteers and context."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Adam Alejandro Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Brian Camille Carlos
    Carmen Carol Catherine Charles Christian Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma Eric
    Francisco Frank George Hannah Hans Helen Henry Isabel Jack Jacques James Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Julie Jürgen Karen Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Lukas Manuel
    Margaret Maria Marie Mark Martin Mary María Matthew Michael Michel Miguel Monika Nancy Nicolas Oliver Olivia Pablo
    Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan
    Thomas Ursula William Wolfgang
""".split()
# Second words that mark a capitalised word pair as a location or organisation.
PLACE_WORDS = "Airport Avenue Bank Center City College Company Hospital Inc Ltd Park Road Street University".split()
# Role-based mailboxes, which do not identify a person.
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster".split()
# Common top-level domains.
TOP_LEVEL_DOMAINS = "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
STREET_WORDS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
# Keywords indicating that the following number or name is not PII.
NON_PII_KEYWORDS = "build checksum chapter commit invoice isbn license order release section serial sku version".split()

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{2,}+"


@dataclass(frozen=True)
class SpanFinder:
    """A regex that generates candidate spans. Texts that do not match the cheaper `guard` prefilter are skipped.

    Well-formed matches of a `base` finder are always treated as PII, regardless of labeler votes.
    """

    kind: str
    pattern: str
    guard: str
    base: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
SPAN_FINDERS = [
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    SpanFinder("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]", base=True),
    SpanFinder("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", base=True),
    SpanFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", base=True),
    SpanFinder(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        r"[\[(]at[\])]",
    ),
    SpanFinder(
        "phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    SpanFinder(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]"
    ),
    SpanFinder(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}} (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{'|'.join(STREET_WORDS)})\b",
        "[0-9]",
    ),
    SpanFinder(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "[0-9]",
    ),
    SpanFinder(
        "name",
        rf"{_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN}(?! \p{{Lu}})",
        "",
    ),
]
PII_KINDS = list(dict.fromkeys(finder.kind for finder in SPAN_FINDERS))

# Gazetteer patterns, by kind, that mark a span as PII or non-PII.
_KNOWN_PII_PATTERNS = {
    "email": rf"(?i)\b(?:{'|'.join(TOP_LEVEL_DOMAINS)})\z",
    "card": r"\A(?:2[2-7]|3[04-8]|4|5[1-5]|6[025])",
    "phone": r"\A(?:\+(?:1|3[1349]|4[1349]|5[25]|61|7|8[126]|91)|\(?[2-9])",
    "address": rf"(?:{'|'.join(word for word in STREET_WORDS if len(word) > 3)})\z",
    "secret": r"\A(?:AKIA|AIza|gh[opsu]_|[sp]k[_-]|xox[abp]-)",
    "name": rf"\A(?:{'|'.join(GIVEN_NAMES)}) ",
}
_NON_PII_PATTERNS = {
    "email": rf"(?i)\A(?:{'|'.join(ROLE_MAILBOXES)})\b",
    "ip": r"\A(?:0|127|255)\.",
    "phone": r"\A(?:\+1[ .-]?)?\(?8(?:00|33|44|55|66|77|88)",
    "name": rf" (?:{'|'.join(PLACE_WORDS)})\z",
}
# Context keywords that typically precede a span of each kind.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail mailto reach write",
    "ip": "address client host ip login",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "security social ssn taxpayer",
    "address": "address deliver home lives resides ship",
    "secret": "apikey bearer credential key passwd password secret token",
    "name": "author dear dr frau herr madame monsieur mr mrs ms name patient prof regards señor señora signed",
}


def _matches_for_kind(text: Column, patterns: dict[str, str]) -> Column:
    """Return whether `text` matches the pattern for the row's kind, or null if that kind has no pattern."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, text.rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _build_context_pattern(keywords: list[str]) -> str:
    """Build a regex matching any keyword followed by at most two words before the end of the text."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Return 1 if `yes` is true, -1 if `no` is true, or 0 to abstain. `no` takes precedence."""
    return F.coalesce(
        *(
            F.when(condition, vote)
            for condition, vote in ((no, -1), (yes, 1))
            if condition is not None
        ),
        F.lit(0),
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression over a span's `kind`, `value`, and `before` and `after` context columns."""
    kind, value, before, after = map(F.col, ("kind", "value", "before", "after"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    well_formed = (
        F.when(kind == "email", True)
        .when(
            kind == "ip",
            value.rlike(rf"\A(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "national_id", ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z"))
    )
    gazetteer_hit = _matches_for_kind(value, _KNOWN_PII_PATTERNS)
    gazetteer_miss = ~gazetteer_hit & kind.isin("card", "name")
    context_patterns = {
        name: _build_context_pattern(keywords.split())
        for name, keywords in _CONTEXT_KEYWORDS.items()
    }
    return {
        "well_formed": _vote(well_formed, ~well_formed),
        "placeholder": _vote(
            no=digits.rlike(r"\A(?:([0-9])\1{6,}+|0?1234567.*)\z")
            | value.rlike("(?i)x{6}")
        ),
        "gazetteer": _vote(
            gazetteer_hit, gazetteer_miss | _matches_for_kind(value, _NON_PII_PATTERNS)
        ),
        "cue": _vote(yes=_matches_for_kind(before, context_patterns)),
        "impersonal_cue": _vote(
            no=before.rlike(_build_context_pattern(NON_PII_KEYWORDS))
        ),
        "embedded": _vote(
            no=before.rlike(r"[\p{L}0-9/]\z") | after.rlike(r"\A(?:[\p{L}0-9]|\.[0-9])")
        ),
    }


def span_features() -> dict[str, Column]:
    """Return binary (0/1) span features that are available to the classifier but not used by any labeler."""
    value, before, after = map(F.col, ("value", "before", "after"))
    conditions = {
        "grouped": value.rlike("[0-9)][ -][0-9]"),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "closes_phrase": after.rlike(r"""\A(?:\z|[\n.,;"'])"""),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}
