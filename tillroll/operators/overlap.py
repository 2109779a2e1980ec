"""Pairwise aggregates over the visits shared by two departments or two models.

Neither operator enumerates the pairs within a visit. Each visit is reduced to one row recording its
members, exploded once per member, and then aggregated with one expression per possible partner. The
row count is therefore linear rather than quadratic in the number of members per visit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from tillroll.operators.encoding import Vocabulary

_WORD_BITS = 64
_PREDICTION_RESULT_COLUMNS = ("predicted_label", "is_right", "loss")


def count_co_occurrences(df: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Count the ``key`` values that have both ``member_a`` and ``member_b``, for every observed pair.

    ``member_a`` sorts before ``member_b``. ``together`` counts the keys with both members, ``with_a``
    and ``with_b`` the keys with each member, and ``total`` all keys.
    """
    size = len(vocabulary)
    # Every key gets a sentinel member at position ``size``, whose counts provide the totals.
    bitmask_words = [
        expr(
            f"bit_or(if(position div {_WORD_BITS} = {word}, shiftleft(1L, position), 0L)) AS word_{word}"
        )
        for word in range(math.ceil(max(size, 1) / _WORD_BITS))
    ]
    flags = [
        f"getbit(word_{position // _WORD_BITS}, {position % _WORD_BITS})"
        for position in range(size)
    ] + ["1Y"]
    membership = (
        vocabulary.encode(df, "position")
        .groupBy(key)
        .agg(*bitmask_words)
        .select(expr(f"array({', '.join(flags)}) AS has"))
    )
    per_member = membership.select(
        "has", posexplode("has").alias("a", "present")
    ).filter(col("present") == 1)
    pair_counts = ", ".join(
        f"sum(get(has, {position}))" for position in range(size + 1)
    )
    matrix = per_member.groupBy("a").agg(expr(f"array({pair_counts}) AS counts"))

    # The matrix has one row per vocabulary entry, so it is small enough to collect into a single row.
    matrix_map = matrix.agg(
        map_from_entries(collect_list(struct("a", "counts"))).alias("matrix")
    )
    matrix_rows = matrix_map.select(
        col("matrix")[size].alias("totals"), explode("matrix").alias("a", "counts")
    )
    pairs = matrix_rows.select(
        "totals", "a", posexplode("counts").alias("b", "together")
    )
    return pairs.filter(
        (col("a") < col("b")) & (col("b") < size) & (col("together") > 0)
    ).select(
        vocabulary.value_at(col("a")).alias("member_a"),
        vocabulary.value_at(col("b")).alias("member_b"),
        "together",
        get("totals", col("a")).alias("with_a"),
        get("totals", col("b")).alias("with_b"),
        get("totals", size).alias("total"),
    )


def compare_models_pairwise(predictions: DataFrame, models: Vocabulary) -> DataFrame:
    """Compare each pair of ``models`` on the visits that both scored.

    ``predictions`` must contain ``visit_id``, the model column, ``predicted_label``, ``is_right`` and
    ``loss``. Duplicate rows are counted once.
    """
    positions = range(max(len(models), 1))

    def aggregate_model_result(position: int) -> Column:
        is_model = col("position") == position
        return struct(
            *[
                F.max(when(is_model, col(name))).alias(name)
                for name in _PREDICTION_RESULT_COLUMNS
            ]
        )

    def aggregate_pair_metrics(position: int) -> Column:
        result_a = col("own")
        result_b = col("verdicts")[position]
        scored_by_both = result_b["loss"].isNotNull()
        return struct(
            count_if(scored_by_both).alias("visit_count"),
            count_if(result_a["predicted_label"] == result_b["predicted_label"]).alias(
                "agree_visits"
            ),
            count_if(result_a["is_right"] & ~result_b["is_right"]).alias(
                "only_a_right"
            ),
            count_if(~result_a["is_right"] & result_b["is_right"]).alias(
                "only_b_right"
            ),
            avg(when(scored_by_both, result_a["loss"])).alias("log_loss_a"),
            avg(result_b["loss"]).alias("log_loss_b"),
        )

    return (
        predictions.withColumn("position", models.position())
        .groupBy("visit_id")
        .agg(array(*map(aggregate_model_result, positions)).alias("verdicts"))
        .select("verdicts", posexplode("verdicts").alias("a", "own"))
        .filter(col("own.loss").isNotNull())
        .groupBy("a")
        .agg(array(*map(aggregate_pair_metrics, positions)).alias("totals"))
        .select("a", posexplode("totals").alias("b", "cell"))
        .filter((col("a") < col("b")) & (col("cell.visit_count") > 0))
        .select(
            models.value_at(col("a")).alias("model_a"),
            models.value_at(col("b")).alias("model_b"),
            "cell.*",
        )
    )
