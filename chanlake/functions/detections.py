"""Expressions over detector boxes: array<struct<class_name, confidence>>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object classes that decide an image's category.
PERSON, BOTTLE, CUP = "person", "bottle", "cup"

# Image categories.
PROMOTIONAL, PRODUCT_DISPLAY, OTHER = "promotional", "product_display", "other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_names(boxes) -> Column:
    return F.transform(_col(boxes), lambda b: b["class_name"])


def has_class(boxes, name: str) -> Column:
    """Whether any box has exactly this class name (null boxes give false)."""
    return F.coalesce(F.exists(_col(boxes), lambda b: b["class_name"] == F.lit(name)), F.lit(False))


def primary_class(boxes) -> Column:
    """Class of the first box, 'none' when there are no boxes."""
    return F.coalesce(F.get(_col(boxes), 0)["class_name"], F.lit("none"))


def mean_confidence(boxes) -> Column:
    """Mean confidence over all boxes, 0.0 when there are none."""
    b = _col(boxes)
    total = F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x["confidence"])
    return F.coalesce(F.try_divide(total, F.size(b).cast("double")), F.lit(0.0))


def joined_classes(boxes) -> Column:
    """Class names in box order joined by ', ' (repeats kept, '' if none)."""
    return F.array_join(class_names(boxes), ", ")


def box_count(boxes) -> Column:
    return F.size(_col(boxes)).cast("int")


def category(has_person: Column, has_bottle: Column, has_cup: Column) -> Column:
    """Person and bottle: promotional; bottle or cup without person: product display."""
    return (
        F.when(has_person & has_bottle, F.lit(PROMOTIONAL))
        .when((has_bottle | has_cup) & ~has_person, F.lit(PRODUCT_DISPLAY))
        .otherwise(F.lit(OTHER))
    )


def image_category(boxes) -> Column:
    return category(has_class(boxes, PERSON), has_class(boxes, BOTTLE), has_class(boxes, CUP))
