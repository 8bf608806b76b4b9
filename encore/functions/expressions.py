"""Column expressions shared by the jobs.  All run JVM-side in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property, as a Java regex class: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.
WHITE_SPACE_CLASS = (
    "[\\u0009\\u000A\\u000B\\u000C\\u000D\\u0020\\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Exactly 40 lower-case hex digits; \z is the absolute end (Java's $ would
# also match before a trailing line break).
HEX40 = "^[0-9a-f]{40}\\z"


def words(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters in ``text``."""
    return F.filter(F.split(text, WHITE_SPACE_CLASS + "+"), lambda w: w != F.lit(""))


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def scaled_rating(plays: Column, baseline: Column) -> Column:
    """``rint(1000 * plays / baseline) / 100`` in double, half to even.

    Null when either side is null or the baseline is zero.
    """
    ratio = (plays.cast("double") * F.lit(1000.0)) / baseline.cast("double")
    return F.when(baseline != 0, F.rint(ratio) / F.lit(100.0))


def stand_in_score(user_id: Column, artist_id: Column, offset: int = 0) -> Column:
    """Deterministic stand-in score ``((31u + 17a + offset) mod 1000) / 100``."""
    raw = (user_id.cast("long") * 31 + artist_id.cast("long") * 17 + F.lit(offset).cast("long"))
    return F.pmod(raw, F.lit(1000).cast("long")).cast("double") / F.lit(100.0)


def sha1_hex(text: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of ``text``, no normalization."""
    return F.sha1(F.encode(text, "UTF-8"))
