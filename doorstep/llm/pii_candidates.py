"""Generate candidate PII spans and the features used to classify them.

The generators favour recall, and their spans may overlap. The patterns use possessive quantifiers
anchored at the start of a character run to avoid catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from doorstep.llm.spans import find_matches

# Context keywords that indicate PII, and keywords that indicate non-personal numbers.
PERSONAL_CUES = (
    "account call card carte contact e-mail fax iban karte mobile móvil phone portable ssn tarjeta tel telefon "
    "teléfono téléphone visa"
).split()
TECHNICAL_CUES = (
    "bestellung build commande facture invoice isbn order pedido rechnung release serial sku timestamp total "
    "tracking version"
).split()

_CONTEXT_CHARACTERS = 24


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, value: (acc + value) % 10)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column, least_digits: int = 16) -> Column:
    digits = extract_digits(value)
    return length(digits).between(least_digits, 19) & (luhn_remainder(digits) == 0)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex rule for PII candidates. Matches of `pattern` that pass `is_certain` are PII regardless of context."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "masked_email",
        r"(?i)(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "local_phone",
        r"\(?(?<![0-9])[0-9]{2,4}\)?[\x20./-]?[0-9]{2,4}(?:[\x20.-]?[0-9]{2,4}){1,3}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?"
    ),
)

# Every candidate contains one of these characters, so texts without any can be skipped.
_PREFILTER_PATTERN = r"[0-9@:\[(]"


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, each with a `certain` flag and a `features` array."""

    def generate_candidates(
        generator_index: int, generator: CandidateGenerator
    ) -> Column:
        return transform(
            find_matches(text, generator.pattern, _CONTEXT_CHARACTERS),
            lambda match: struct(
                lit(generator_index).alias("number"),
                lit(generator.kind).alias("kind"),
                generator.is_certain(match["value"]).alias("certain"),
                match.alias("match"),
            ),
        )

    def to_span(candidate: Column) -> Column:
        return struct(
            candidate.kind.alias("kind"),
            candidate.match.start.alias("start"),
            candidate.match.end.alias("end"),
            candidate.certain.alias("certain"),
            _extract_features(candidate).alias("features"),
        )

    candidates = concat(
        *(
            generate_candidates(index, generator)
            for index, generator in enumerate(GENERATORS)
        )
    )
    return when(
        text.rlike(_PREFILTER_PATTERN), transform(candidates, to_span)
    ).otherwise(array())


def _extract_features(candidate: Column) -> Column:
    value, before, after = (
        candidate.match[name] for name in ("value", "before", "after")
    )
    format_features = [
        *(candidate.number == index for index in range(len(GENERATORS))),
        candidate.certain,
        _is_card(value, least_digits=13),
        length(value),
        length(extract_digits(value)),
        regexp_count(value, lit("[A-Za-z0-9]+")),
        length(regexp_extract(value, "[A-Za-z0-9]+", 0)),
        value.contains("."),
        value.rlike(r"\A[(0]"),
        value.rlike(r"\A(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}\z"),
    ]
    context_features = [
        before.rlike(r"(?:[\w+]|[0-9)][\x20.:-])\z"),
        after.rlike(r"\A(?:\w|[\x20.:-][0-9])"),
        *(
            before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b")
            for cues in (PERSONAL_CUES, TECHNICAL_CUES)
        ),
    ]
    return array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )
