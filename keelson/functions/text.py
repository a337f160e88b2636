"""String features of names, tickets and cabins as native Column expressions.

All of these compile into whole-stage code; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, so that any space-like separator delimits tokens.
_TITLE_PATTERN = r"(?U)^[^,]*,\s*(\S+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_title(name: Column | str = "Name") -> Column:
    """First whitespace-delimited token after the first comma, dot kept.

    ``"Choulk, the Countess. X"`` gives ``"the"``.  No comma, or only spaces
    after it, gives null.
    """
    return F.nullif(F.regexp_extract(_col(name), _TITLE_PATTERN, 1), F.lit(""))


def last_name(name: Column | str = "Name") -> Column:
    """Text before the first comma, or the whole value without one."""
    return F.substring_index(_col(name), ",", 1)


def text_length(c: Column | str) -> Column:
    """Length in characters (code points)."""
    return F.length(_col(c))


def first_char(c: Column | str) -> Column:
    return F.substring(_col(c), 1, 1)


def first_letter(c: Column | str, default: str | None = None) -> Column:
    """First character; ``default`` when the value is null."""
    out = first_char(c)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def ticket_prefix(ticket: Column | str = "Ticket", none: str = "Nothing") -> Column:
    """Text before the first space when the ticket starts in the range 'A'..'z'."""
    t = _col(ticket)
    head = first_char(t)
    return F.when((head >= F.lit("A")) & (head <= F.lit("z")), F.substring_index(t, " ", 1)) \
        .otherwise(F.lit(none))


# Leading ticket characters kept as their own group, and those pooled as low tickets.
TICKET_KEEP = ["1", "2", "3", "S", "P", "C", "A"]
TICKET_LOW = ["W", "4", "7", "6", "L", "5", "8"]


def ticket_group(ticket: Column | str = "Ticket") -> Column:
    """First character if kept, 'Low_ticket' if low, else 'Other_ticket'."""
    head = first_char(ticket)
    return (F.when(head.isin(TICKET_KEEP), head)
            .when(head.isin(TICKET_LOW), F.lit("Low_ticket"))
            .otherwise(F.lit("Other_ticket")))


def token_count(c: Column | str, sep: str = " ") -> Column:
    """Pieces after splitting at each single separator; 0 for null."""
    return F.coalesce(F.size(F.split(_col(c), sep, -1)), F.lit(0))


def cabin_number(cabin: Column | str = "Cabin") -> Column:
    """The last cabin code without its deck letter, as a 32-bit integer.

    Null when the cabin is null, the rest is empty or not all ASCII digits,
    or the number does not fit in 32 bits.
    """
    rest = F.substring(F.substring_index(_col(cabin), " ", -1), 2, 1 << 30)
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("int"))


def null_flag(c: Column | str) -> Column:
    return _col(c).isNull().cast("int")


def salutation(name: Column | str = "Name") -> Column:
    """Letters of the first ' <letters>.' match in a name; null if none."""
    return F.nullif(F.regexp_extract(_col(name), r" ([A-Za-z]+)\.", 1), F.lit(""))
