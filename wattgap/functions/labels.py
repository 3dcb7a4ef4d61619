"""Energy-class helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Energy and greenhouse classes, best to worst.
CLASSES = ("A", "B", "C", "D", "E", "F", "G")


def class_rank(col: Column) -> Column:
    """'A'..'G' -> 1..7; any other text (lower case, blank, NULL) -> NULL."""
    ranks = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(i + 1))])
    return F.try_element_at(ranks, col)


def is_class(col: Column) -> Column:
    """True when the value is exactly one of 'A'..'G'."""
    return col.isin(*CLASSES)


def renovation_cost_per_m2(n_classes: Column) -> Column:
    """Works cost in EUR per m2 for a jump of n classes: 300, 350, then 400."""
    return F.when(n_classes == 1, 300.0).when(n_classes == 2, 350.0).otherwise(400.0)
