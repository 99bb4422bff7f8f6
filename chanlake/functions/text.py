"""Text expressions: word tokens, channel keys and keyword patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token is a maximal run of Unicode letters, digits and underscores,
# so Ethiopic script and accented letters stay whole.
TOKEN_REGEX = r"[\p{L}\p{N}_]+"

# Report tokens must have at least this many characters.
MIN_TOKEN_LENGTH = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Array of lower-cased word tokens of a text, in order (null text gives null)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_REGEX), 0)


def channel_key(name) -> Column:
    """Lower-case hex MD5 of the channel name's UTF-8 bytes."""
    return F.md5(_col(name))


def strip_handle(handle) -> Column:
    """Channel handle without leading or trailing '@' (case kept)."""
    return F.regexp_replace(_col(handle), r"^@+|@+$", "")


def keyword_like_pattern(keyword) -> Column:
    """Turn a search keyword into a LIKE pattern that contains it anywhere.

    '%' and '_' stay wildcards. A backslash before '%', '_' or another
    backslash makes that character literal; any other backslash is dropped,
    so every result is a valid pattern with '\\' as escape character. A lone
    backslash at the end escapes the closing '%'.
    """
    return F.regexp_replace(F.concat(F.lit("%"), _col(keyword), F.lit("%")), r"(\\[%_\\])|\\", "$1")


def keyword_like_pattern_text(keyword: str) -> str:
    """Python form of :func:`keyword_like_pattern` for a single parameter."""
    return re.sub(r"(\\[%_\\])|\\", lambda m: m[1] or "", f"%{keyword}%")
