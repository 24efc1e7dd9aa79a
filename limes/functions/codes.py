"""Cause-code predicates for death records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 three-character categories counted as violent deaths: firearm
# discharge (W32-W34), assault (X85-Y09), events of undetermined intent
# (Y10-Y34), legal intervention and war (Y35), and sequelae of assault (Y87)
# and of legal intervention (Y89).
VIOLENT_CAUSE_RANGES = [("W", 32, 34), ("X", 85, 99), ("Y", 0, 35), ("Y", 87, 87), ("Y", 89, 89)]


def expand_ranges(ranges) -> list[str]:
    """Expand (letter, first, last) ranges into three-character codes."""
    return [f"{letter}{n:02d}" for letter, lo, hi in ranges for n in range(lo, hi + 1)]


VIOLENT_CAUSE_PREFIXES = expand_ranges(VIOLENT_CAUSE_RANGES)
# Assault alone (X85-Y09), the health services' count of homicides.
ASSAULT_CAUSE_PREFIXES = expand_ranges([("X", 85, 99), ("Y", 0, 9)])

# Other causes from outside the body, by the first three characters.
ACCIDENT_CAUSE_RANGE = ("V01", "X59")
SUICIDE_CAUSE_RANGE = ("X60", "X84")
ASSAULT_CAUSE_RANGE = ("X85", "Y09")
UNDETERMINED_CAUSE_RANGE = ("Y10", "Y34")


def external_cause(code: Column) -> Column:
    """``accident``, ``suicide``, ``homicide`` or ``undetermined``; null for any other code."""
    short = F.when(code.rlike("^[V-Y][0-9][0-9]"), F.substring(code, 1, 3))
    return (F.when(short.between(*ACCIDENT_CAUSE_RANGE), "accident").when(short.between(*SUICIDE_CAUSE_RANGE), "suicide")
            .when(short.between(*ASSAULT_CAUSE_RANGE), "homicide").when(short.between(*UNDETERMINED_CAUSE_RANGE), "undetermined"))


def has_prefix(code: Column, prefixes: list[str]) -> Column:
    """True when the first characters of ``code`` are one of ``prefixes``.

    The comparison is case-sensitive and a null code gives null, which a
    filter drops. A ``startswith`` disjunction on the leading letters is added
    in front so the Parquet reader can skip row groups by statistics.
    """
    lengths = sorted({len(p) for p in prefixes})
    letters = sorted({p[0] for p in prefixes})
    coarse = reduce(lambda a, b: a | b, [code.startswith(c) for c in letters])
    exact = reduce(lambda a, b: a | b, [F.substring(code, 1, n).isin([p for p in prefixes if len(p) == n]) for n in lengths])
    return coarse & exact


def is_violent_cause(code: Column) -> Column:
    return has_prefix(code, VIOLENT_CAUSE_PREFIXES)
