"""Detect stock splits and back-adjust historical prices.

In a real price move, P/B and P/E change with the price, so the implied book value and earnings per
share stay constant. After a split, both jump together with the price. The same happens for a misread
price, such as one with a dropped decimal point, but only temporarily. The two cases are distinguished
by whether a price is consistent with the majority of its neighbours.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    percentile_approx,
    product,
    rint,
    row_number,
    signum,
    struct,
    try_divide,
    when,
)

from panelwatch.operators.changes import flag_changes
from panelwatch.operators.series import (
    stock_window,
    preceding_window,
    lag_snapshot,
    cumulative_window,
    unbounded_window,
)
from panelwatch.sources.history import History

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_PER_SHARE_METRICS = ("book", "earnings")
# Outlier threshold when neither ratio is available: half the log difference caused by a 10x decimal point error.
_FALLBACK_OUTLIER_THRESHOLD = log(10) / 2
# Additional price movement allowed in the week of a split, as a fraction of the split's log change.
_PRICE_MOVE_TOLERANCE = 0.6
# Increments to try when rounding a split ratio, in order of preference.
_SPLIT_RATIO_INCREMENTS = (5, 1, 1 / 2, 1 / 4, 1 / 5, 1 / 3, 1 / 10)
# Ratios that lag the price add noise to per-share metrics. A shift must reach this multiple of the noise to count.
_NOISE_MULTIPLIER = 7
# Cap the noise estimate, since a stock with few rows may have mostly real jumps.
_MAX_NOISE = 0.04


def split_adjusted_prices(
    spark: SparkSession,
    data_dir: str,
    min_ratio: float = 1.1,
    tolerance: float = 0.02,
    min_outlier_factor: float = 1.3,
) -> DataFrame:
    """Adjust every positive price to the stock's latest share basis and flag the remaining rises and falls.

    ``event`` is ``split``, ``reverse_split``, ``misread``, or ``unconfirmed`` for a jump that lacks the ratios
    before and after to verify it, or that is on a stock's last row. ``split_ratio`` is new shares per old
    share: at least ``min_ratio`` in either direction, rounded to the simplest fraction within ``tolerance``, if any.
    Both thresholds increase for stocks with noisy metrics, and the tolerance also grows with the ratio. A misread
    price is off by a factor of at least ``min_outlier_factor``. The adjusted price is the price divided by
    ``adjustment``, the product of all later split ratios; it is null for misread prices, including
    suspected ones on the last row.
    """
    prices_df = (
        History(spark, data_dir).values("price", "per", "pbr").filter(col("price") > 0)
    )
    shifts_df = _with_level_shifts(
        _flag_outliers(
            _with_log_metrics(prices_df, log(min_ratio) - tolerance),
            log(min_outlier_factor),
        )
    )
    ratio = col("split_ratio")
    is_outlier = col("stray")
    event = (
        when(is_outlier, when(col("is_last"), "unconfirmed").otherwise("misread"))
        .when(ratio > 1, "split")
        .when(ratio < 1, "reverse_split")
        .when(
            isnull("evidence") & (F.abs("price_step") >= col("least_step")),
            "unconfirmed",
        )
    )
    adjusted_df = (
        _with_split_ratios(shifts_df, tolerance)
        .select(
            "code",
            "target_date",
            "ordinal",
            is_outlier,
            "price",
            event.alias("event"),
            ratio,
        )
        .withColumn(
            "adjustment",
            coalesce(
                product(ratio).over(preceding_window(_newest_first_window())), lit(1.0)
            ),
        )
        .withColumn(
            "adjusted_price", when(~is_outlier, try_divide("price", "adjustment"))
        )
        .withColumn("prev_adjusted_price", lag_snapshot("adjusted_price"))
    )
    # Dividing by different adjustments introduces floating-point error, which must not be flagged as a change.
    current_price = col("adjusted_price")
    prev_price = col("prev_adjusted_price")
    is_unchanged = F.abs(current_price - prev_price) <= 1e-12 * current_price
    denoised_df = adjusted_df.withColumn(
        "prev_adjusted_price", when(is_unchanged, current_price).otherwise(prev_price)
    )
    return flag_changes(
        denoised_df.drop("ordinal", "stray"), "adjusted_price", "prev_adjusted_price"
    )


def _with_log_metrics(prices_df: DataFrame, min_log_shift: float) -> DataFrame:
    """Add log price and per-share metrics (``logs``), a noise estimate (``jitter``) and a shift threshold (``least_step``)."""
    log_price = F.log("price")
    log_book = log_price - F.log("pbr")
    log_earnings = log_price - F.log("per")
    abs_log_change = F.abs(
        coalesce(
            *(
                col(f"logs.{name}") - lag(f"logs.{name}").over(stock_window())
                for name in _PER_SHARE_METRICS
            )
        )
    )
    noise = coalesce(
        percentile_approx("wobble", 0.5).over(unbounded_window(stock_window())),
        lit(0.0),
    )
    return (
        prices_df.withColumn(
            "logs",
            struct(
                log_book.alias("book"),
                log_earnings.alias("earnings"),
                log_price.alias("price"),
            ),
        )
        .withColumn("wobble", abs_log_change)
        .withColumn("jitter", least(noise, lit(_MAX_NOISE)))
        .withColumn(
            "least_step",
            greatest(lit(min_log_shift), _NOISE_MULTIPLIER * col("jitter")),
        )
    )


def _is_joint_jump(
    book_shift: Column, earnings_shift: Column, price_shift: Column
) -> Column:
    """Check whether all non-null per-share shifts are large and the price shift is similar. Null if both are null."""
    reference_shift = coalesce(book_shift, earnings_shift)
    is_large = least(
        book_shift * signum(reference_shift), earnings_shift * signum(reference_shift)
    ) >= col("least_step")
    return is_large & (
        F.abs(price_shift - reference_shift)
        <= _PRICE_MOVE_TOLERANCE * F.abs(reference_shift)
    )


def _flag_outliers(df: DataFrame, min_log_error: float) -> DataFrame:
    """Flag outliers as ``stray`` by majority vote of neighbouring rows. A stock's first row has no baseline and is exempt."""
    neighbour_cols = {
        f"neighbour_{i}": lead("logs", offset).over(stock_window())
        for i, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }

    def vote(neighbour: str) -> Column:
        log_diffs = [
            col(f"logs.{name}") - col(f"{neighbour}.{name}")
            for name in (*_PER_SHARE_METRICS, "price")
        ]
        log_error = F.abs(log_diffs[-1])
        is_jump = (log_error >= min_log_error) & coalesce(
            _is_joint_jump(*log_diffs), log_error > _FALLBACK_OUTLIER_THRESHOLD
        )
        return when(isnull(neighbour), 0).when(is_jump, -1).otherwise(1)

    is_first, is_last = (
        lead("ordinal", offset).over(stock_window()).isNull() for offset in (-1, 1)
    )
    windowed_df = df.withColumns(
        neighbour_cols | {"is_first": is_first, "is_last": is_last}
    )
    return windowed_df.withColumn(
        "stray", ~col("is_first") & (sum(map(vote, neighbour_cols), lit(1)) < 0)
    )


def _with_level_shifts(df: DataFrame) -> DataFrame:
    """Add each metric's level shift at non-outlier rows, comparing the nearest valid values before and from the row on."""
    is_valid = ~col("stray")
    shift_cols = {}
    for name in (*_PER_SHARE_METRICS, "price"):
        valid_value = when(is_valid, col(f"logs.{name}"))
        after, before = (
            last(valid_value, True).over(window)
            for window in (
                cumulative_window(_newest_first_window()),
                preceding_window(stock_window()),
            )
        )
        if name in _PER_SHARE_METRICS:
            # Use the median of three rows on each side so one slightly wrong price is not treated as a level shift.
            after = coalesce(
                _median_of_three(
                    [
                        lead(valid_value, offset).over(stock_window())
                        for offset in (0, 1, 2)
                    ]
                ),
                after,
            )
            before = coalesce(
                _median_of_three(
                    [
                        lag(valid_value, offset).over(stock_window())
                        for offset in (1, 2, 3)
                    ]
                ),
                before,
            )
        shift_cols[f"{name}_step"] = when(is_valid, after - before)
    has_ratio = (
        is_valid
        & coalesce(*(f"logs.{name}" for name in _PER_SHARE_METRICS)).isNotNull()
    )
    shifts_df = df.withColumns(
        shift_cols | {"gap": count_if(has_ratio).over(preceding_window(stock_window()))}
    )
    return shifts_df.withColumn("evidence", coalesce("book_step", "earnings_step"))


def _with_split_ratios(df: DataFrame, tolerance: float) -> DataFrame:
    """Add ``split_ratio`` where all metrics jump together. Across a run of missing ratios, only the best-fitting row gets it."""
    reference_shift = col("evidence")
    shifts = [col(f"{name}_step") for name in (*_PER_SHARE_METRICS, "price")]
    best_fit_window = Window.partitionBy("code", "gap").orderBy(
        F.abs(shifts[-1] - reference_shift).asc_nulls_last(), "ordinal"
    )
    is_split = _is_joint_jump(*shifts) & (row_number().over(best_fit_window) == 1)

    def round_within_tolerance(factor: Column, increment: float) -> Column:
        rounded = rint(factor / increment) / (1 / increment)
        return when(
            F.abs(rounded / factor - 1)
            <= tolerance * (1 + F.log(factor)) + 3 * col("jitter"),
            rounded,
        )

    # Either per-share metric may also have changed for unrelated reasons, so one match is enough.
    factors = [exp(F.abs(shift)) for shift in shifts[:-1]]
    best_factor = coalesce(
        *(
            round_within_tolerance(factor, increment)
            for increment in _SPLIT_RATIO_INCREMENTS
            for factor in factors
        ),
        *factors,
    )
    return df.withColumn(
        "split_ratio", when(is_split, best_factor ** -signum(reference_shift))
    )


def _median_of_three(values: list[Column]) -> Column:
    """Return the median of three values, or null if any of them is null."""
    return sum(values) - least(*values) - greatest(*values)


def _newest_first_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy(desc("ordinal"))
