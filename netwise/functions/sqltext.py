"""DuckDB SQL fragments that state the shared rules independently of Spark.

The jobs' reference SQL (used by the tests to check the Spark results) is
built from these, so a rule is written once per engine.
"""

from __future__ import annotations

# Unicode white space (the same set as Java's (?U)\s): tab to carriage
# return, next-line and every separator character.
WS = r"[\x{09}-\x{0D}\x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def facility(x: str) -> str:
    pair = r"\(([^)]*)\)"
    return (
        f"CASE WHEN regexp_matches({x}, '{pair}') "
        f"THEN {strip(f'regexp_extract({x}, {chr(39)}{pair}{chr(39)}, 1)')} "
        f"ELSE 'Unspecified Facility' END"
    )


def parse_count(x: str) -> str:
    t = strip(x)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?0*|\\.0+)$') "
        f"THEN CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END"
    )


def members_or_zero(x: str) -> str:
    return f"coalesce({parse_count(x)}, 0)"


def nets(m: str) -> str:
    return (
        f"CASE WHEN {m} <= 0 THEN 0 WHEN {m} <= 2 THEN 1 WHEN {m} <= 4 THEN 2 "
        f"WHEN {m} <= 6 THEN 3 ELSE 4 END"
    )


def facility_label(x: str) -> str:
    return strip(f"substr(translate({x}, '[]\\/*?', '______'), 1, 30)")


NA_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA')"
