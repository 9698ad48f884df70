"""Parse raw review lines into named text columns.

A well-formed dump line is one review: 23 fields joined by ``,`` with no quoting
or escaping. A comma inside a review therefore shifts later fields to the right and
a line break inside a review cuts the record in two; such lines almost always fail
the checks and are dropped, which is what each *profile* below is for.

A profile lists which positions must hold a valid int, boolean or double, which
must merely exist, and which positions are kept under which names. Kept values stay
exactly as written (strings); :func:`apply_types` gives them declared types.

All operators here are narrow (per-line) transformations: no shuffle, and every
cast and array access is null-safe, so dirty input never throws under ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lenient import (
    FIELD_PATTERNS,
    bool_valid,
    bool_value,
    double_valid,
    double_value,
    int_valid,
    int_value,
    long_value,
)

SEPARATOR = ","

# Field names of a full 23-position review line, in position order.
FIELD_NAMES = (
    "index", "app_id", "app_name", "review_id", "language", "review",
    "timestamp_created", "timestamp_updated", "recommended", "votes_helpful",
    "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
    "received_for_free", "written_during_early_access", "authorSteamid",
    "authorNum_games_owned", "authorNum_reviews", "authorPlaytime_forever",
    "authorPlaytime_last_two_weeks", "authorPlaytime_at_review", "authorLast_played",
)
POSITION = {name: i for i, name in enumerate(FIELD_NAMES)}

_CHECKS = {"int": int_valid, "boolean": bool_valid, "double": double_valid}


@dataclass(frozen=True)
class Profile:
    """Which positions a line must satisfy, and which it keeps."""

    name: str
    checks: dict  # position -> "int" | "boolean" | "double" | "present"
    keep: tuple  # positions kept, in output order

    @property
    def columns(self) -> list[str]:
        return [FIELD_NAMES[p] for p in self.keep]


def _checks(ints=(), booleans=(), doubles=(), present=()) -> dict:
    out = {}
    for kind, positions in (("int", ints), ("boolean", booleans),
                            ("double", doubles), ("present", present)):
        for p in positions:
            out[p] = kind
    return dict(sorted(out.items()))


FULL = Profile(
    "full",
    _checks(ints=(0, 1, 3, 6, 7, 9, 10, 17, 18), booleans=(8, 13, 14, 15),
            doubles=(11, 19, 20, 21, 22), present=(2, 4, 5, 12, 16)),
    tuple(range(23)),
)
CORE = Profile(
    "core",
    _checks(ints=(0, 1, 3, 9, 12), booleans=(8, 13), doubles=(19,), present=(2, 5)),
    (0, 1, 2, 3, 4, 5, 8, 9, 12, 13, 19),
)
TEXT = Profile(
    "text",
    _checks(ints=(1, 3, 9, 12), booleans=(8, 13), doubles=(19,), present=(2, 5)),
    (1, 2, 3, 4, 5, 8, 9, 12, 13, 19),
)
PROFILES = {p.name: p for p in (FULL, CORE, TEXT)}

# Declared types for typed analysis; anything not listed stays a string.
TYPED = {
    "index": "int", "app_id": "int", "review_id": "int", "votes_helpful": "int",
    "votes_funny": "int", "comment_count": "int", "authorNum_games_owned": "int",
    "authorNum_reviews": "int",
    "timestamp_created": "bigint", "timestamp_updated": "bigint", "authorSteamid": "bigint",
    "recommended": "boolean", "steam_purchase": "boolean", "received_for_free": "boolean",
    "written_during_early_access": "boolean",
    "weighted_vote_score": "double", "authorPlaytime_forever": "double",
    "authorPlaytime_last_two_weeks": "double", "authorPlaytime_at_review": "double",
    "authorLast_played": "double",
}


def split_fields(lines: DataFrame, value_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Add ``fields`` (every field, empty ones kept) and ``n_fields`` to each line."""
    fields = F.split(F.col(value_col), _literal_regex(sep), -1)
    return lines.select(
        F.col(value_col), fields.alias("fields"), F.size(fields).alias("n_fields")
    )


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def position_check(fields: Column, position: int, kind: str) -> Column:
    """Predicate: ``fields[position]`` exists and is valid for ``kind``."""
    value = F.get(fields, position)
    if kind == "present":
        return value.isNotNull()
    return F.coalesce(_CHECKS[kind](value), F.lit(False))


def profile_predicate(fields: Column, profile: Profile) -> Column:
    """AND of all the checks of ``profile`` (never NULL)."""
    pred = F.lit(True)
    for pos, kind in profile.checks.items():
        pred = pred & position_check(fields, pos, kind)
    return pred


def line_check(line: Column, profile: Profile) -> Column:
    """The same predicate on an unsplit comma-separated line, as a single pattern.

    Much cheaper than one check per field, and lines that fail are never split.
    """
    fields = [FIELD_PATTERNS.get(profile.checks.get(p), "[^,]*+") for p in range(max(profile.checks) + 1)]
    return line.rlike("^" + ",".join(fields) + r"(?:,|\z)")


def first_failure(fields: Column, profile: Profile) -> Column:
    """Lowest position failing ``profile``'s checks, NULL when the line passes."""
    out = F.lit(None).cast("int")
    for pos, kind in sorted(profile.checks.items(), reverse=True):
        out = F.when(~position_check(fields, pos, kind), F.lit(pos)).otherwise(out)
    return out


def _split_once(lines: DataFrame, value_col: str, sep: str) -> DataFrame:
    """One row per line with its fields, split exactly once.

    The generator keeps the optimizer from inlining ``split`` into every check
    when the filter is pushed below the projection.
    """
    fields = F.split(F.col(value_col), _literal_regex(sep), -1)
    return lines.select(F.col(value_col), F.explode(F.array(fields)).alias("fields"))


def parse_reviews(lines: DataFrame, profile: Profile | str = "core",
                  value_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Keep the lines that pass ``profile`` and name the kept positions.

    Narrow transformation: split, filter, project; repeats are kept.
    """
    profile = PROFILES[profile] if isinstance(profile, str) else profile
    fields = F.col("fields")
    if sep == SEPARATOR:
        split = _split_once(lines.where(line_check(F.col(value_col), profile)), value_col, sep)
    else:
        split = _split_once(lines, value_col, sep).where(profile_predicate(fields, profile))
    return split.select(
        *[F.get(fields, p).alias(FIELD_NAMES[p]) for p in profile.keep]
    )


def realigned_fields(fields: Column) -> Column:
    """The 23 fields of a line whose title or review may hold commas, NULL if there are none.

    One empty trailing field is taken off. The first two and the last 17 fields of a longer
    line have fixed places. Between them, the review id is the first int, after at least one
    field of title, that a language (lower-case a-z) and at least one field of review follow.
    """
    n = F.size(fields)
    middle = F.slice(fields, 3, F.greatest(n - 19, F.lit(0)))
    starts_review = F.transform(middle, lambda x, i: (
        (i > 0) & (i + 2 < F.size(middle)) & F.coalesce(F.get(middle, i + 1).rlike(r"^[a-z]+\z"), F.lit(False)) & int_valid(x)))
    at = F.array_position(starts_review, True).cast("int")  # from 1; 0 when there is none
    joined = F.concat(
        F.slice(fields, 1, 2),
        F.array(
            F.array_join(F.slice(middle, 1, F.greatest(at - 1, F.lit(0))), SEPARATOR),
            F.get(middle, at - 1), F.get(middle, at),
            F.array_join(F.slice(middle, at + 2, F.size(middle)), SEPARATOR)),
        F.slice(fields, -17, 17))
    return F.when(n == 23, fields).when((n > 23) & (at > 0), joined)


def _realigned(lines: DataFrame, value_col: str) -> DataFrame:
    """Each line with its ``fields`` after realignment and whether that changed them."""
    split = _split_once(lines, value_col, SEPARATOR)
    fields, n = F.col("fields"), F.size("fields")
    extra = (n > 23) & (F.get(fields, n - 1) == "")
    trimmed = split.select(value_col, F.explode(F.array(F.when(extra, F.slice(fields, 1, n - 1)).otherwise(fields))).alias("fields"))
    return trimmed.select(value_col, (n > 23).alias("realigned"), F.explode(F.array(realigned_fields(fields))).alias("fields"))


def realigned_reviews(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Full-profile rows, with those recovered from lines that commas made too long.

    ``realigned`` tells the recovered rows. Repeats are kept.
    """
    return _realigned(lines, value_col).where(profile_predicate(F.col("fields"), FULL)).select(
        *[F.get("fields", F.lit(p)).alias(FIELD_NAMES[p]) for p in FULL.keep], "realigned")


def unrecoverable_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that :func:`realigned_reviews` leaves out, as they are."""
    return _realigned(lines, value_col).where(~profile_predicate(F.col("fields"), FULL)).select(value_col)


def rejected_lines(lines: DataFrame, profile: Profile | str = "full",
                   value_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Lines ``profile`` drops, with their field count and first failing position."""
    profile = PROFILES[profile] if isinstance(profile, str) else profile
    split = _split_once(lines, value_col, sep)
    fields = F.col("fields")
    return (
        split.select(
            F.col(value_col).alias("value"),
            F.size(fields).alias("n_fields"),
            first_failure(fields, profile).alias("first_bad_position"),
        ).where(F.col("first_bad_position").isNotNull())
    )


def profile_summary(lines: DataFrame, profiles=("full", "core", "text"),
                    value_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Per profile: lines, kept and rejected, in one pass over the lines."""
    if sep == SEPARATOR:
        checks = [line_check(F.col(value_col), PROFILES[name]) for name in profiles]
    else:
        lines = _split_once(lines, value_col, sep)
        checks = [profile_predicate(F.col("fields"), PROFILES[name]) for name in profiles]
    counts = lines.agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(c).alias(n) for n, c in zip(profiles, checks, strict=True)])
    stacked = ", ".join(f"'{n}', `{n}`" for n in profiles)
    return counts.select(
        F.col("lines"),
        F.expr(f"stack({len(profiles)}, {stacked}) as (profile, kept)"),
    ).select(
        "profile", "lines", "kept", (F.col("lines") - F.col("kept")).alias("rejected")
    )


def typed_value(name: str, c: Column) -> Column:
    kind = TYPED.get(name)
    if kind == "int":
        return int_value(c)
    if kind == "bigint":
        return long_value(c)
    if kind == "boolean":
        return bool_value(c)
    if kind == "double":
        return double_value(c)
    return c


def apply_types(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Give parsed text columns their declared types (invalid text becomes NULL)."""
    types = TYPED if types is None else types
    return df.select(
        *[
            typed_value(c, F.col(c)).cast(types[c]).alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column, or a NaN in any double column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)
