"""Column expressions for tweet text: entities, words and integer parsing.

All of these are built-in Spark expressions (Java regex, array functions), so
they run inside whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity patterns; group 1 is the entity (hashtag, mention) or the whole URL.
# A tag needs an ASCII letter or '_' and may continue with Latin-1 letters; the
# character before '#' must not be an ASCII letter, digit, '&' or '/'.
HASHTAG_PATTERN = r"(?:^|[^0-9A-Za-z&/])[#＃]([0-9A-Za-z_]*[A-Za-z_][0-9A-Za-z_À-ÖØ-öø-ÿ]*)"
MENTION_PATTERN = r"(?:^|[^0-9A-Za-z_])[@＠]([0-9A-Za-z_]{1,20})"
# White space is spelled out (space, tab, LF, VT, FF, CR) so every regex engine agrees.
URL_PATTERN = r"((?:https?://|www\.)[^ \t\n\x0B\f\r<>\"]*[^ \t\n\x0B\f\r<>\".,;:!?)])"

# A word is a maximal run of characters other than space, '"', ',', '(', ')' and '*'.
WORD_PATTERN = r'[^ ",()*]+'

# Words of free-text locations and search text: Unicode letters, digits and '_'.
PLACE_WORD_PATTERN = r"[\p{L}\p{Nd}_]+"

# An optional sign and decimal digits, nothing else.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(text: Column | str, pattern: str, group: int) -> Column:
    """All non-overlapping leftmost matches of ``pattern``; an empty list for null text."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), group), F.array().cast("array<string>"))


def hashtags(text: Column | str) -> Column:
    """Hashtags of a text in order, case and repeats kept."""
    return extract_all(text, HASHTAG_PATTERN, 1)


def mentions(text: Column | str) -> Column:
    """Mentioned user names in order, at most 20 characters each."""
    return extract_all(text, MENTION_PATTERN, 1)


def urls(text: Column | str) -> Column:
    """URLs starting with http://, https:// or www., trailing punctuation removed."""
    return extract_all(text, URL_PATTERN, 1)


def words(text: Column | str) -> Column:
    """Words split on space, double quote, comma, parentheses and star."""
    return extract_all(text, WORD_PATTERN, 0)


def place_words(text: Column | str) -> Column:
    """Lower-cased runs of Unicode letters, digits and '_' (an empty list for null)."""
    return extract_all(F.lower(_col(text)), PLACE_WORD_PATTERN, 0)


def parse_integer(text: Column | str, kind: str = "bigint") -> Column:
    """Parse text as an integer of ``kind`` (bigint or int).

    Spaces around the value are ignored; anything else than an optional sign and
    digits, or a value out of range, gives null.  ``try_cast`` keeps ANSI mode from
    raising on overflow.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast(kind))


def has_content(text: Column | str) -> Column:
    """True when the text holds at least one character above U+0020 (false for null)."""
    return F.coalesce(_col(text).rlike(r"[^\x00-\x20]"), F.lit(False))
