"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.corpus import let
from paysieve.llm.spans import locate


class Kind(NamedTuple):
    """A type of PII entity and the rules for detecting it.

    :param pattern: Java regular expression that matches its mentions.
    :param canonical: Normalizes a mention so that mentions of the same entity compare equal.
    :param accept: Optional predicate that validates a match.
    :param clue: Substring present in every match, used as a prefilter; documents without it are skipped.
    """

    name: str
    pattern: str
    canonical: Callable[[Column], Column] = F.lower
    accept: Callable[[Column], Column] | None = None
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and avoid stack
# overflows on very long runs of letters or digits.
ENTITY_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", accept=_is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _extract_digits, _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _extract_digits, _is_phone, clue="+"),
)


def find_mentions(text: Column, kinds: Sequence[Kind] = ENTITY_KINDS) -> Column:
    """Return ``start, order, end, kind, entity`` for every mention, sorted by start and then by position in ``kinds``.

    Each kind is matched independently, so mentions of different kinds may overlap. A match that fails validation
    is dropped without retrying a shorter match.
    """

    def find_kind_mentions(bound_text: Column, order: int, kind: Kind) -> Column:
        prefiltered = F.when(bound_text.contains(kind.clue), bound_text).otherwise("")
        return F.transform(
            locate(prefiltered, F.lit(kind.pattern), kind.accept),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(order).alias("order"),
                match["end"].alias("end"),
                F.lit(kind.name).alias("kind"),
                F.concat(F.lit(f"{kind.name}:"), kind.canonical(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    return let(
        text,
        lambda bound: F.sort_array(
            F.concat(
                *(
                    find_kind_mentions(bound, *indexed_kind)
                    for indexed_kind in enumerate(kinds)
                )
            )
        ),
    )
