"""The kinds of personal data that are protected, as patterns with checks, in built-in expressions.

The patterns are possessive and start only where a run of their characters starts. They match what
their plain forms would, but in linear time and constant stack on runs of any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from tallyhouse.llm.columns import let


class EntityKind(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    ``clue`` is a quicker pattern that every text with a match contains. Matches with the same
    ``identity`` name the same entity.
    """

    name: str
    pattern: str
    clue: str = ""
    check: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower

    def occurs_in(self, text: Column) -> Column:
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return text.rlike(self.clue) & exists(matches, lambda match: self.check(match))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    up_to_255 = "^0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"
    return forall(split(match, r"\."), lambda part: part.rlike(up_to_255))


def _is_card_number(match: Column) -> Column:
    def luhn_term(character: Column, from_end: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (from_end % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    def passes(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda so_far, term: so_far + term)
        return length(digits).between(13, 19) & (total % 10 == 0)

    return let(_extract_digits(match), passes)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


EMAIL = EntityKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = EntityKind(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _has_valid_octets
)
CARD = EntityKind(
    "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
)
PHONE = EntityKind(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number, _extract_digits
)

PII_ENTITY_KINDS = (EMAIL, IP, CARD, PHONE)


def entity_kind_from_names(kind: str, names: Iterable[str]) -> EntityKind:
    """A kind for the given names or phrases, matched as whole words in any case."""
    choices = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    if not choices:
        raise ValueError("give at least one name")
    return EntityKind(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{choices})(?![\p{{L}}\p{{N}}])"
    )
