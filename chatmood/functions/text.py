"""Text helpers: blank tests, the two cleaners, tokens and stop words.

All helpers are Column -> Column expressions built from Spark's native
string, regex and higher-order array functions, so they run inside the
JVM and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters the cleaners and the tokenizer split
# on: tab, line feed, vertical tab, form feed, carriage return and space.
W_CLASS = r"\t\n\x{0B}\f\r "

# Characters that make a value blank: the Unicode White_Space property
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.
BLANK_CLASS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# A URL (scheme or www. prefix, case-sensitive, plus the following run of
# non-white-space) or a mention (@ plus ASCII word characters).
URL_OR_MENTION = r"(?:https?://|www\.)[^" + W_CLASS + r"]*|@[A-Za-z0-9_]+"

# What the valence cleaner keeps: ASCII letters, the six white-space
# characters, U+007F-U+1F9F and U+E000-U+10FC00 (most emoji and many
# non-Latin scripts). Everything else is deleted.
VALENCE_DROP = r"[^A-Za-z" + W_CLASS + r"\x{7F}-\x{1F9F}\x{E000}-\x{10FC00}]"

# What the polarity cleaner keeps: ASCII letters, underscore, white space.
POLARITY_DROP = r"[^A-Za-z_" + W_CLASS + r"]"

# Emoji code points that form tokens of their own.
EMOJI_CLASS = r"\x{1F300}-\x{1FAFF}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | ~c.rlike("[^" + BLANK_CLASS + "]")


def strip_urls_and_mentions(c: Column | str) -> Column:
    """Remove URLs and mentions left to right without leaving a space."""
    return F.regexp_replace(_col(c), URL_OR_MENTION, "")


def clean_for_valence(c: Column | str) -> Column:
    """Text for the valence scorer: no URLs, mentions, digits or ASCII
    punctuation; emoji and most other scripts kept; lower-cased."""
    return F.lower(F.regexp_replace(strip_urls_and_mentions(c), VALENCE_DROP, ""))


def clean_for_polarity(c: Column | str) -> Column:
    """Text for the polarity scorer: only ASCII letters, underscore and
    white space survive; lower-cased."""
    return F.lower(F.regexp_replace(strip_urls_and_mentions(c), POLARITY_DROP, ""))


def tokenize(c: Column | str) -> Column:
    """Split at each white-space run; edge white space gives empty edge
    tokens and an empty text gives ``[""]``."""
    return F.split(_col(c), "[" + W_CLASS + "]+", -1)


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column | str, stop_words=None) -> Column:
    """Drop stop words, keeping order and repeats (unlike array_except)."""
    words = list(stop_words if stop_words is not None else default_stop_words())
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with one space."""
    return F.array_join(_col(tokens), " ")


def valence_tokens(valence_text: Column | str) -> Column:
    """Tokens the valence scorer reads: white-space split, every emoji in
    U+1F300-U+1FAFF its own token, empty tokens dropped."""
    spaced = F.regexp_replace(_col(valence_text), "([" + EMOJI_CLASS + "])", " $1 ")
    return F.filter(F.split(spaced, "[" + W_CLASS + "]+", -1), lambda t: t != "")


def emoji_list(c: Column | str) -> Column:
    """Every emoji code point (U+1F300-U+1FAFF) of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit("([" + EMOJI_CLASS + "])"), 1)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(c))


# Unicode White_Space runs, for normal forms.
_WHITE_SPACE_RUN = (r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def collapse_white_space(c: Column | str) -> Column:
    """Replace runs of Unicode white space by one space and trim the edges."""
    one = F.regexp_replace(_col(c), _WHITE_SPACE_RUN, " ")
    return F.regexp_replace(one, r"^ | $", "")
