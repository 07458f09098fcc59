"""Dimension label cleaning. Strings are compared exactly, with no trimming, case folding or normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

MISSING_LABEL = "NULL"


def is_blank(label: Column) -> Column:
    return label.isNull() | (label == "")


def blank_to_sentinel(label: Column, sentinel: str = MISSING_LABEL) -> Column:
    """Replace null and empty labels with ``sentinel`` so they are grouped into one series."""
    return when(is_blank(label), sentinel).otherwise(label)


def canonical_labels(label: Column, aliases: Mapping[str, str]) -> Column:
    """Map each alias in ``aliases`` to its canonical label. Other values are unchanged."""
    lookup = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return coalesce(try_element_at(lookup, label), label) if aliases else label
