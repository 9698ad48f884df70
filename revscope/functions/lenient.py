"""Lenient readers for numbers and booleans written as text.

Raw dumps write numbers in odd forms (``12.0``, `` 7 ``, ``1e3``, ``n/a``). The
rules below accept exactly what a permissive (non-ANSI) SQL cast accepts and give
NULL for everything else, so they behave the same whether or not the session runs
in ANSI mode: nothing here can throw on bad input.

* int: optional sign, digits with an optional fraction (or a dot and digits alone),
  surrounding white space ignored; the fraction is dropped (``1.9`` -> 1) and the
  integer part must fit the target width. ``1e3``, ``0x1F`` and the empty string fail.
* boolean: one of true,t,yes,y,1 / false,f,no,n,0, any case, white space around.
* double: a decimal number with optional exponent and optional trailing d/f, or
  NaN, Inf, Infinity with an optional sign, white space around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*(?<s>[+-]?)(?:(?<d>\d+)(?:\.\d*)?|\.\d+)\s*$"
INT_REWRITE = "${s}0${d}"  # sign, a guard zero, the integer digits
TRUE_PATTERN = r"(?i)^\s*(true|t|yes|y|1)\s*$"
FALSE_PATTERN = r"(?i)^\s*(false|f|no|n|0)\s*$"
BOOL_PATTERN = r"(?i)^\s*(true|t|yes|y|1|false|f|no|n|0)\s*$"
DOUBLE_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[df]?|nan|inf|infinity)\s*$"
)


def _digits_up_to(limit: str) -> str:
    """A pattern for the digits of all numbers from 0 to ``limit``."""
    after = len(limit) - 1
    smaller = [rf"{limit[:k]}[0-{int(d) - 1}]\d{{{after - k}}}" for k, d in enumerate(limit) if d != "0"]
    return "|".join([rf"\d{{1,{after}}}", *smaller, limit])


#: The same rules for one field inside a longer pattern; ints must fit 32 bits.
FIELD_PATTERNS = {
    "int": rf"\s*(?:(?:[+-]?0*(?:{_digits_up_to('2147483647')})|-0*2147483648)(?:\.\d*)?|[+-]?\.\d+)\s*",
    "boolean": f"(?i:{BOOL_PATTERN[5:-1]})",
    "double": f"(?i:{DOUBLE_PATTERN[5:-1]})",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_text(c) -> Column:
    """Sign and integer digits of a lenient int, or NULL when the text is no int.

    One regex pass: a matching text is rewritten to sign + "0" + digits, which
    never equals the original (the original's digit run cannot start with the
    inserted zero), and a text that does not match comes back unchanged.
    """
    c = _col(c)
    rewritten = F.regexp_replace(c, INT_PATTERN, INT_REWRITE)
    return F.when(rewritten != c, rewritten)


def _integer_value(c, kind: str) -> Column:
    """The integer a text denotes; only texts in an odd form need the regex."""
    plain = _col(c).try_cast(kind)
    return F.coalesce(F.when(plain.cast("string") == _col(c), plain), _integer_text(c).try_cast(kind))


def int_value(c) -> Column:
    """32-bit integer part of a lenient int, NULL if invalid or out of range."""
    return _integer_value(c, "int")


def long_value(c) -> Column:
    """64-bit integer part of a lenient int, NULL if invalid or out of range."""
    return _integer_value(c, "bigint")


def int_valid(c) -> Column:
    return int_value(c).isNotNull()


def bool_value(c) -> Column:
    """True/False for the accepted boolean words, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(TRUE_PATTERN), F.lit(True)).when(
        c.rlike(FALSE_PATTERN), F.lit(False)
    )


def bool_valid(c) -> Column:
    return _col(c).rlike(BOOL_PATTERN)


def double_valid(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(DOUBLE_PATTERN), F.lit(False))


def double_value(c) -> Column:
    """The double a lenient double text denotes (NaN and infinities included)."""
    c = _col(c)
    return F.when(double_valid(c), c.try_cast("double"))
