"""Z-score standardization with statistics fitted on training data only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.arrays import select_by_position
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.profiling import aggregate_per_column
from tillroll.operators.selection import quote_identifier


class Moments(NamedTuple):
    """The mean and sample standard deviation of a feature; None when there are too few rows to compute them."""

    mean: float | None
    std: float | None

    def z_score(self, value):
        """Return the z-score of a column or a number. A constant feature scales to 0."""
        return (value - self.mean) / self.std if self.std else 0.0


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``mean`` and sample standard deviation ``std`` for each ``column_name`` in a single scan."""

    def build_moment_exprs(column: str) -> dict[str, str]:
        # Merging partial moments can give a constant column a tiny nonzero std, which scaling would amplify into noise.
        return {
            "mean": f"avg({column})",
            "std": f"stddev_samp({column}) * double(min({column}) != max({column}))",
        }

    return aggregate_per_column(
        df, {name: build_moment_exprs(quote_identifier(name)) for name in columns}
    )


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Collect :func:`compute_column_moments` into a dict keyed by column name."""
    return {
        name: Moments(mean, std)
        for name, mean, std in compute_column_moments(df, columns).collect()
    }


def z_scores(moments: Mapping[str, Moments]) -> dict[str, Column]:
    """Return a z-score expression for each column in ``moments``."""
    return {name: lit(stats.z_score(col(name))) for name, stats in moments.items()}


def standardize(df: DataFrame, moments: Mapping[str, Moments]) -> DataFrame:
    """Replace each column in ``moments`` with its z-score."""
    return df.withColumns(z_scores(moments))


def indicator_moments(vocabulary: Vocabulary) -> list[Moments]:
    """Derive the moments of each one-hot indicator from the vocabulary counts, avoiding a wide scan."""
    total = sum(vocabulary.counts)
    return [
        Moments(
            count / total,
            (
                math.sqrt(count * (total - count) / (total * (total - 1)))
                if total > 1
                else None
            ),
        )
        for count in vocabulary.counts
    ]


def scaled_indicators(position: Column, vocabulary: Vocabulary) -> Column:
    """Return the standardized one-hot vector for the vocabulary value at ``position``."""
    moments = indicator_moments(vocabulary)
    return select_by_position(
        position,
        [stats.z_score(1) for stats in moments],
        [stats.z_score(0) for stats in moments],
        "double",
    )
