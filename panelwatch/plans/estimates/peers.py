"""Approximate nearest-neighbour search for peer stocks, by scores and by price returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    var_pop,
    when,
)

from panelwatch.catalog import SCORE_COLUMNS
from panelwatch.functions.numbers import clamp
from panelwatch.operators.neighbours import CELL_SIZE, nearest_neighbours
from panelwatch.operators.series import with_returns
from panelwatch.runtime import materialize
from panelwatch.sources.history import History

# Clip returns to this magnitude so that a single stock split does not dominate the similarity.
_MAX_ABS_RETURN = 0.2


def approx_similar_stocks(
    spark: SparkSession,
    data_dir: str,
    n_peers: int = 5,
    overlap: int = 6,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each stock's nearest neighbours by its eleven scores in the latest snapshot, with exact distances."""
    history = History(spark, data_dir)
    scores = history.values(
        *SCORE_COLUMNS, dates=history.calendar.newest(1).dates
    ).dropna(subset=list(SCORE_COLUMNS))
    vectors = materialize(
        scores.select(col("code").alias("id"), array(*SCORE_COLUMNS).alias("vector"))
    )
    return nearest_neighbours(vectors, n_peers, overlap, cell_size).select(
        col("id").alias("code"),
        "place",
        col("neighbour").alias("peer_code"),
        "distance",
    )


def approx_comoving_stocks(
    spark: SparkSession,
    data_dir: str,
    min_returns: int = 26,
    min_similarity: float = 0.8,
    overlap: int = 8,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """For each stock with enough returns, find the closest peer by cosine similarity of mean-centred returns.

    For unit vectors, the nearest neighbour also has the highest cosine similarity. Returns have little
    structure to partition on, so the search needs a higher ``overlap`` than it does for scores.
    """
    history = History(spark, data_dir)
    clipped = col("move")
    series = (
        with_returns(history.values("price"))
        .withColumn(
            "move", clamp(col("price_return"), -_MAX_ABS_RETURN, _MAX_ABS_RETURN)
        )
        .filter(clipped.isNotNull())
        .groupBy("code")
        .agg(
            count("*").alias("n_returns"),
            avg(clipped).alias("mean"),
            when(
                F.min(clipped) < F.max(clipped), sqrt(var_pop(clipped) * count("*"))
            ).alias("length"),
            map_from_entries(collect_list(struct("ordinal", clipped))).alias("moves"),
        )
        .filter(col("n_returns") >= min_returns)
    )
    unit_vector = transform(
        sequence(lit(1), lit(len(history.calendar))),
        lambda ordinal: coalesce(
            try_element_at("moves", ordinal) - col("mean"), lit(0.0)
        )
        / col("length"),
    )
    vectors = materialize(
        series.select(
            "code", "n_returns", when(col("length") > 0, unit_vector).alias("vector")
        )
    )

    similarity = 1 - col("distance") ** 2 / 2
    best_matches = (
        nearest_neighbours(
            vectors.dropna().withColumnRenamed("code", "id"), 1, overlap, cell_size
        )
        .filter(similarity >= min_similarity)
        .select(
            col("id").alias("code"),
            col("neighbour").alias("partner_code"),
            similarity.alias("similarity"),
        )
    )
    return vectors.drop("vector").join(best_matches, "code", "left")
