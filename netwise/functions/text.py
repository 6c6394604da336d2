"""Text Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Java regular expressions are ASCII-only by default; the
``(?U)`` flag makes ``\\s`` and ``\\w`` follow Unicode, which matters for the
no-break spaces and tabs that hand-typed exports carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSPECIFIED_FACILITY = "Unspecified Facility"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def lower(c: Column | str) -> Column:
    return F.lower(_c(c))


def tokens(c: Column | str) -> Column:
    """Unicode-white-space separated pieces, empty pieces dropped (null stays null)."""
    return F.regexp_extract_all(_c(c), F.lit(r"(?U)\S+"), 0)


def name_key(c: Column | str) -> Column:
    """Tokens lower-cased and joined by one space: case and spacing do not matter."""
    return F.array_join(tokens(F.lower(_c(c))), " ")


def strip_lower(c: Column | str) -> Column:
    """Lower case of the stripped text: the key for case- and padding-blind lookups."""
    return F.lower(strip(c))


def facility_name(org_unit_name: Column | str) -> Column:
    """Facility of a catchment-area name ``Area (Facility)``.

    The text between the first "(" and the next ")" after it, stripped; "()"
    gives "". A null name, or one without such a pair, gives
    "Unspecified Facility".
    """
    s = _c(org_unit_name)
    open_at = F.instr(s, "(")
    after = F.substr(s, open_at + 1, F.length(s))
    close_at = F.instr(after, ")")
    inside = F.substr(after, F.lit(1), close_at - 1)
    return F.when((open_at > 0) & (close_at > 0), strip(inside)).otherwise(
        F.lit(UNSPECIFIED_FACILITY)
    )


def facility_label(facility: Column | str) -> Column:
    """Sheet-safe facility label: each of ``[ ] \\ / * ?`` becomes "_", the
    text is cut to 30 characters and stripped."""
    return strip(F.substring(F.translate(_c(facility), "[]\\/*?", "______"), 1, 30))


def worker_name(created_by: Column | str) -> Column:
    """Display name of a worker account text ``Surname, First (login)``.

    Each "(x)" with x one or more word characters is deleted, the rest is
    stripped, split on ", ", reversed and joined with one space, then stripped
    again: "Phiri, Mary (m.phiri)" gives "Mary (m.phiri) Phiri" because a
    login with a dot is not a word.
    """
    cleaned = strip(F.regexp_replace(_c(created_by), r"(?U)\(\w+\)", ""))
    return strip(F.array_join(F.reverse(F.split(cleaned, ", ")), " "))


def worker_label(name: Column | str, areas: Column | str) -> Column:
    """Sheet label ``"NAME - AREAS"`` with ``[ ] : * ? /`` deleted, cut to 31."""
    text = F.concat_ws(" - ", _c(name), _c(areas))
    return F.substring(F.translate(text, "[]:*?/", ""), 1, 31)


def match_text(c: Column | str) -> Column:
    """Text as the fuzzy matchers compare it: each character that is not a
    Unicode letter, digit or underscore becomes a space; lower case; spaces
    at both ends removed."""
    spaced = F.regexp_replace(_c(c), r"[^\p{L}\p{Nd}_]", " ")
    return F.regexp_replace(F.lower(spaced), r"^ +| +$", "")


def first_char(c: Column | str) -> Column:
    return F.substring(_c(c), 1, 1)


def column_or(df, name: str, default: str | None = None) -> Column:
    """``df[name]`` when the column exists, else the literal ``default``.

    The default applies only to an absent column; blank cells stay as they are.
    """
    return F.col(name) if name in df.columns else F.lit(default).cast("string")


def fill_defaults(df, mapping: dict):
    """``na.fill`` over only the columns the frame has (a missing one is not an error)."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.na.fill(present) if present else df
