"""Skew-resistant window calculations that avoid processing a hot key in a single task."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.plans.lookups import get_shuffle_partitions

_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_ROWS_PER_TASK = 1_000_000


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, ordered by ``order_by``, excluding the current row.

    A key's first row gets sums of 0 and null maxima. Use the maximum of ``struct(order_by, value)``
    to get the latest preceding value. Keys must not be null. The first ``order_by`` column must be
    numeric, and nulls sort first.

    A plain window would sort a hot key in one task. Instead, rows are range-partitioned into
    quantile slices, a window runs within each key and slice, and the result is combined with the
    aggregates of the preceding slices. ``df`` is read three times, so checkpoint it first if it is
    expensive to compute. Slicing is skipped if ``most_rows``, a measured upper bound on the rows
    per key, fits in a single task.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: F.sum(value) for name, value in sums.items()}
    aggs |= {name: F.max(value) for name, value in maxima.items()}
    if keys and most_rows is not None and most_rows <= _ROWS_PER_TASK:
        window = _preceding_frame(Window.partitionBy(*keys).orderBy(*order_by))
        windowed = df.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )
        return windowed.withColumns({name: F.coalesce(name, F.lit(0)) for name in sums})
    sliced = _with_range_slice(df, order_by[0])
    slice_keys = [*keys, "_slice"]

    cross_slice_window = _preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    slice_aggs = sliced.groupBy(*slice_keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    prefix_aggs = slice_aggs.select(
        *slice_keys,
        F.struct(
            *(F.sum(name).over(cross_slice_window).alias(name) for name in sums),
            *(F.max(name).over(cross_slice_window).alias(name) for name in maxima),
        ).alias("_carried"),
    )

    in_slice_window = _preceding_frame(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )

    def combine_aggregates(name: str) -> Column:
        in_slice = aggs[name].over(in_slice_window)
        prefix = F.col("_carried")[name]
        if name in sums:
            return F.coalesce(in_slice, F.lit(0)) + F.coalesce(prefix, F.lit(0))
        return F.greatest(in_slice, prefix)

    return sliced.join(prefix_aggs, slice_keys, "left").select(
        *df.columns, *(combine_aggregates(name).alias(name) for name in aggs)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit before the shuffle, so a task sends at most ``n`` rows of any group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_n_overall(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank in ``place``.

    The limit is applied first, so the single-partition window processes only those rows.
    """
    return top_n_per_group(df.orderBy(*order_by).limit(n), [], order_by, n)


def _preceding_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_range_slice(df: DataFrame, column: str) -> DataFrame:
    """Add a ``_slice`` index that buckets rows by approximate quantiles of ``column``."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    bounds = df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [-inf, *sorted(set(bounds) or {0.0}), inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_slice")
    position = F.coalesce(F.col(column).cast("double"), F.lit(-inf))
    return bucketizer.transform(df.withColumn("_position", position)).withColumn(
        "_slice", F.col("_slice").cast("int")
    )
