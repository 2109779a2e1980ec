"""First-line and basket feature encoders for visits, and the statistics they fit on the training lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count

from tillroll import files
from tillroll.concurrency import run_in_parallel
from tillroll.functions.arrays import feature_array, one_hot
from tillroll.functions.scalars import weekend_flag
from tillroll.operators.aggregates import (
    aggregate_high_cardinality,
    mode_from_counts,
    position_counts,
    aggregate_by_each_column,
)
from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.cleaning import (
    IMPUTED_COLUMNS,
    filter_complete_lines,
    fill_constant,
)
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.joins import Lookup, frequency_encode
from tillroll.operators.scaling import (
    Moments,
    indicator_moments,
    fit_moments,
    scaled_indicators,
    z_scores,
)
from tillroll.operators.visits import (
    BASE_FEATURES,
    build_base_features,
    label_aggregates,
    first_line_value,
)
from tillroll.workspace import materialize, materialize_table

BASKET_FEATURES = ("scan_sum", "is_weekend", "line_count", "mean_fineline_freq")

_FITTED_STATE_SCHEMA = "fineline int, department string, departments array<string>, department_lines array<bigint>"


def impute_with_zeros(lines: DataFrame) -> DataFrame:
    """Fill null quantities and finelines with 0 for inference. Imputed finelines collide with the real code 0."""
    return fill_constant(lines, {"scan_count": 0, "fineline": 0})


def impute_with_modes(lines: DataFrame, modes: dict[str, Any]) -> DataFrame:
    """Fill null quantities with 0, and null finelines and departments with the training modes, for inference."""
    return fill_constant(lines, {"scan_count": 0, **modes})


@dataclass(frozen=True)
class LineStatistics:
    """Modes, fineline frequencies and the department vocabulary, fitted on the complete training lines."""

    modes: dict[str, Any]
    frequencies: Lookup
    departments: Vocabulary

    @classmethod
    def fit(cls, train_lines: DataFrame) -> Self:
        """Compute all three statistics in a single scan."""
        counts = Lookup.of(
            aggregate_by_each_column(
                filter_complete_lines(train_lines), IMPUTED_COLUMNS
            ),
            *IMPUTED_COLUMNS,
        )
        finelines, departments = (
            counts.table.filter(col("column_name") == name) for name in IMPUTED_COLUMNS
        )
        frequencies = finelines.select("fineline", col("n").alias("fineline_freq"))
        return cls(
            modes=counts.table.agg(
                *[mode_from_counts(name).alias(name) for name in IMPUTED_COLUMNS]
            )
            .first()
            .asDict(),
            frequencies=Lookup(frequencies, ("fineline",), counts.is_small),
            departments=Vocabulary.from_counts(departments, "department"),
        )


def train_visits(train_lines: DataFrame, learned: LineStatistics) -> DataFrame:
    """Return the base features, trip type and first ``department`` of each visit with at least one complete line."""
    return _with_first_department(
        filter_complete_lines(train_lines), learned.departments, learned.frequencies
    )


def unlabelled_visits(lines: DataFrame, learned: LineStatistics) -> DataFrame:
    """Return the base features and first ``department`` of each unlabelled visit, imputing with the training modes.

    Departments not seen in training become null.
    """
    return _with_first_department(
        impute_with_modes(lines, learned.modes), learned.departments
    )


def _with_first_department(
    lines: DataFrame, departments: Vocabulary, frequencies: Lookup | None = None
) -> DataFrame:
    # Aggregate the integer index so Spark can use hash aggregation; the string name would force a sort of every line.
    visits = build_base_features(
        departments.encode(lines, "position"),
        first_line_value("position"),
        frequencies=frequencies,
    )
    return visits.withColumn("department", departments.value_at(col("position"))).drop(
        "position"
    )


class FirstLineFeatures:
    """Model inputs built from a visit's base features and the department of its first line.

    ``visits`` is the materialized output of :func:`train_visits`. Each statistic is computed from it
    lazily. The feature arrays are column expressions shared by training and test visits, which prevents
    train/test skew.
    """

    def __init__(self, visits: DataFrame) -> None:
        self.visits = visits

    @classmethod
    def fit(
        cls, train_lines: DataFrame, learned: LineStatistics | None = None
    ) -> FirstLineFeatures:
        """Aggregate the training lines into visits and materialize them. Pass ``learned`` statistics to save a scan."""
        return cls(
            materialize(
                train_visits(train_lines, learned or LineStatistics.fit(train_lines))
            )
        )

    @classmethod
    def fit_base(cls, train_lines: DataFrame) -> FirstLineFeatures:
        """Like :meth:`fit`, for models that don't use department features."""
        return cls(materialize(build_base_features(filter_complete_lines(train_lines))))

    @cached_property
    def classes(self) -> Vocabulary:
        """The vocabulary of trip types in the training visits."""
        return Vocabulary.fit(self.visits, "trip_type")

    @cached_property
    def departments(self) -> Vocabulary:
        """The vocabulary of first-line departments in the training visits."""
        return Vocabulary.fit(self.visits, "department")

    @cached_property
    def moments(self) -> dict[str, Moments]:
        """Mean and standard deviation of each base feature over the training visits."""
        return fit_moments(self.visits, BASE_FEATURES)

    def moments_table(self) -> DataFrame:
        """Return the ``position``, ``kind``, name, mean and standard deviation of every :meth:`wide` feature."""
        spark = self.visits.sparkSession
        base_moments, departments = run_in_parallel(
            spark, [lambda: self.moments, lambda: self.departments]
        )
        moments_by_kind = {
            "base": base_moments.items(),
            "department": zip(departments.values, indicator_moments(departments)),
        }
        feature_stats = [
            (kind, name, *moments)
            for kind, entries in moments_by_kind.items()
            for name, moments in entries
        ]
        rows = [(position, *stats) for position, stats in enumerate(feature_stats)]
        return create_small_dataframe(
            spark,
            rows,
            "position int, kind string, feature string, mean double, std double",
        )

    def adopt_moments(self, moments_df: DataFrame) -> None:
        """Load the scaling parameters of the base features from a saved :meth:`moments_table`."""
        base_rows = (
            moments_df.filter(col("kind") == "base")
            .orderBy("position")
            .take(len(BASE_FEATURES))
        )
        self.moments = {row.feature: Moments(row.mean, row.std) for row in base_rows}

    def indicators(self) -> Column:
        """One-hot encode the visit's first department. Departments not seen in training encode as all zeros."""
        return one_hot(self.departments.position(), len(self.departments), "int")

    def wide(self) -> Column:
        """Return the unscaled base features followed by the department indicators, used by the random forests."""
        return feature_array([col(name) for name in BASE_FEATURES], self.indicators())

    def scaled_base(self) -> Column:
        """Return the z-scores of the base features, used by the baseline network."""
        return feature_array(list(z_scores(self.moments).values()))

    def scaled_wide(self) -> Column:
        """Return the z-scores of all :meth:`wide` features, used by the department network."""
        return concat(
            self.scaled_base(),
            scaled_indicators(self.departments.position(), self.departments),
        )


class BasketEncoder(LineStatistics):
    """Model inputs built from all the lines of a visit.

    All statistics are fitted on the training data, so a visit's features don't depend on the other visits
    being scored. A saved encoder can therefore be reused for later batch and streaming inference.
    """

    def encode_lines(self, lines: DataFrame) -> DataFrame:
        """Impute missing values and add ``is_weekend``, ``fineline_freq`` and ``department_index``.

        Unseen finelines get frequency 0, and unseen departments get a null index.
        """
        imputed = impute_with_modes(lines, self.modes).withColumn(
            "is_weekend", weekend_flag(col("weekday"))
        )
        return self.departments.encode(
            frequency_encode(imputed, "fineline", self.frequencies), "department_index"
        )

    def roll_up(self, lines: DataFrame) -> DataFrame:
        """Return one row per visit with ``BASKET_FEATURES`` and ``departments`` (line counts per known department)."""
        return aggregate_high_cardinality(
            self.encode_lines(lines),
            ["visit_id"],
            *label_aggregates(lines),
            F.sum("scan_count").alias("scan_sum"),
            first_line_value("is_weekend"),
            count("*").alias("line_count"),
            avg("fineline_freq").alias("mean_fineline_freq"),
            position_counts("department_index", len(self.departments)).alias(
                "departments"
            ),
        )

    @staticmethod
    def layout() -> Column:
        """Return the feature array expression for the output of :meth:`roll_up`."""
        return feature_array(
            [col(name) for name in BASKET_FEATURES], col("departments")
        )

    def save(self, path: str) -> None:
        """Write the encoder's fitted state to ``path``."""
        spark = self.frequencies.table.sparkSession
        state = (
            self.modes["fineline"],
            self.modes["department"],
            self.departments.values,
            self.departments.counts,
        )
        run_in_parallel(
            spark,
            [
                lambda: materialize_table(
                    create_small_dataframe(spark, [state], _FITTED_STATE_SCHEMA),
                    files.join(path, "modes_and_vocabulary"),
                ),
                lambda: materialize_table(
                    self.frequencies.table, files.join(path, "fineline_counts")
                ),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BasketEncoder:
        """Load an encoder written by :meth:`save`."""
        state = (
            spark.read.schema(_FITTED_STATE_SCHEMA)
            .parquet(files.join(path, "modes_and_vocabulary"))
            .first()
        )
        counts = spark.read.schema("fineline int, fineline_freq bigint").parquet(
            files.join(path, "fineline_counts")
        )
        return cls(
            modes={name: state[name] for name in IMPUTED_COLUMNS},
            frequencies=Lookup.of(counts, "fineline"),
            departments=Vocabulary(
                "department",
                "string",
                tuple(state.departments),
                tuple(state.department_lines),
            ),
        )
