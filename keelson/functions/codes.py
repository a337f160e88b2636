"""Ordinal recodings of categorical passenger values as native map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import first_char, salutation

# Sex codes of the ordinal model table.
SEX_CODES = {"male": 0, "female": 1}
# Port codes of the ordinal model table.
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
# Salutation codes: Mr 1; Miss, Mlle, Ms 2; Mrs, Mme 3; Master 4; the rare titles 5.
RARE_SALUTATIONS = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer", "Dona"]
SALUTATION_CODES = {"Mr": 1, "Miss": 2, "Mlle": 2, "Ms": 2, "Mrs": 3, "Mme": 3, "Master": 4,
                    **{t: 5 for t in RARE_SALUTATIONS}}
# Ticket codes by first character: 1 -> 1, 2 -> 2, 3 / S / C / A -> 3.
TICKET_CODES = {"1": 1, "2": 2, "3": 3, "S": 3, "C": 3, "A": 3}
# Deck codes by first character of the cabin: A, C, F -> 1; B, D, E -> 2.
DECK_CODES = {"A": 1, "C": 1, "F": 1, "B": 2, "D": 2, "E": 2}


def lookup(c: Column, mapping: dict, default=None) -> Column:
    """Dictionary recode; unmapped values become ``default`` (null by default)."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    out = F.try_element_at(m, c)
    return out if default is None else F.coalesce(out, F.lit(default))


def sex_code(c: Column | str = "Sex") -> Column:
    return lookup(F.col(c) if isinstance(c, str) else c, SEX_CODES)


def port_code(c: Column | str = "Embarked") -> Column:
    return lookup(F.col(c) if isinstance(c, str) else c, PORT_CODES)


def salutation_code(name: Column | str = "Name") -> Column:
    return lookup(salutation(name), SALUTATION_CODES, 0)


def ticket_code(ticket: Column | str = "Ticket") -> Column:
    return lookup(first_char(ticket), TICKET_CODES, 0)


def deck_code(cabin: Column | str = "Cabin") -> Column:
    return lookup(first_char(cabin), DECK_CODES, 0)
