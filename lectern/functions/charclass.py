"""Regular-expression character classes derived from Python's string predicates.

Tag cleaning deletes every character for which ``str.isdigit`` holds, and
message decoding strips the characters for which ``str.isspace`` holds.  Java's
``\\d`` and ``\\s`` cover different sets, so the classes are generated once on
the driver from the predicates themselves and shipped to the JVM as explicit
code-point ranges.
"""

from __future__ import annotations

import sys
from functools import lru_cache


def _ranges(predicate) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                out.append((start, prev))
                start = prev = cp
    if start is not None:
        out.append((start, prev))
    return out


def _java_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


@lru_cache(maxsize=None)
def space_class() -> str:
    """Java regex class of every character with ``str.isspace()``."""
    return _java_class(_ranges(str.isspace))


@lru_cache(maxsize=None)
def digit_chars() -> str:
    """All ``str.isdigit()`` characters as one string (for ``translate``)."""
    return "".join(chr(cp) for lo, hi in _ranges(str.isdigit) for cp in range(lo, hi + 1))


@lru_cache(maxsize=None)
def space_chars() -> str:
    """All ``str.isspace()`` characters as one string (for ``btrim``)."""
    return "".join(chr(cp) for lo, hi in _ranges(str.isspace) for cp in range(lo, hi + 1))
