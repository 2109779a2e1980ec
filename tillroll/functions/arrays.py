"""Expressions that build feature and target arrays.

Their size doesn't depend on the width of the array, so wide vocabularies stay inside generated code.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, greatest, least, lit, pmod


def literal_array(values: Iterable, element_type: str) -> Column:
    """A constant array of ``element_type``, sent to the JVM in one call and folded into a literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def select_by_position(
    position: Column, on: Sequence, off: Sequence, element_type: str
) -> Column:
    """The entries of ``off``, but that of ``on`` at ``position`` (from 0). Null switches nothing."""
    on_array = literal_array(on, element_type)
    off_array = literal_array(off, element_type)
    # Clamping sends every unusable position past the end, yet evaluates ``position`` only once.
    before = pmod(least(greatest(position, lit(-1)), lit(len(off))), lit(len(off) + 1))
    return concat(
        F.slice(off_array, 1, before),
        F.slice(on_array, before + 1, 1),
        F.slice(off_array, before + 2, len(off)),
    )


def one_hot(position: Column, width: int, element_type: str = "double") -> Column:
    """``width`` zeros with a one at ``position``; only zeros if that is null or out of range."""
    return select_by_position(position, [1] * width, [0] * width, element_type)


def feature_array(scalars: Sequence[Column], *blocks: Column) -> Column:
    """One array of doubles: the scalar features in order, then the entries of each block."""
    head = array(*[scalar.cast("double") for scalar in scalars])
    return concat(head, *[block.cast("array<double>") for block in blocks])
