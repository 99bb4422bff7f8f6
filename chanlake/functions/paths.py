"""Path expressions for image files: separators, channel and message id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def forward_slashes(path) -> Column:
    """Path with every backslash turned into '/'."""
    return F.translate(_col(path), "\\", "/")


def last_segment(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def parent_segment(path) -> Column:
    """Segment before the last one; null when the path has a single segment."""
    p = _col(path)
    return F.when(p.contains("/"), F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def image_message_id(path) -> Column:
    """Message id text of an image path: its last segment with '.jpg' removed."""
    return F.replace(last_segment(path), F.lit(".jpg"), F.lit(""))


def strip_extension(segment) -> Column:
    """File name without its final extension (unchanged if it has none)."""
    s = _col(segment)
    return F.regexp_replace(s, r"\.[^.]*$", "")


def canonical_long(text) -> Column:
    """The bigint whose decimal text is exactly ``text``, else null.

    Lets joins compare ids as numbers while keeping text semantics:
    '007' or '+7' never match 7.
    """
    t = _col(text)
    v = t.try_cast("bigint")
    return F.when(v.cast("string") == t, v)
