"""Aggregate expressions that merge partial means and deviations into overall statistics.

The pooled sum of squared deviations is the within-group term plus the between-group term (Chan,
Golub and LeVeque, 1979). Each input row is a partial aggregate. Rows are merged per grouping key,
or over ``window`` if one is given.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, greatest, lit, sqrt, try_divide, when


def pooled_mean(
    count: Column, mean: Column, window: WindowSpec | None = None
) -> Column:
    """Compute the overall mean from each partial aggregate's ``count`` and ``mean``."""
    return try_divide(within(F.sum(count * mean), window), within(F.sum(count), window))


def pooled_sum_of_squares(
    count: Column, mean: Column, sum_sq_dev: Column, window: WindowSpec | None = None
) -> Column:
    """Compute the overall sum of squared deviations from the partial sums ``sum_sq_dev``.

    Computed directly, the between-group term sum(n * (mean - M)^2) needs an extra pass for the
    overall mean M. Expressing it with two covariances allows a single pass with map-side
    aggregation. It also avoids the catastrophic cancellation that a naive sum of squares suffers
    for values far from zero, such as air pressure.
    """
    num_partials = within(F.count(count * mean), window)
    cov_sum_mean, cov_count_mean = (
        within(covar_pop(x, mean), window) for x in (count * mean, count)
    )
    between_sum_sq = num_partials * (
        cov_sum_mean - pooled_mean(count, mean, window) * cov_count_mean
    )
    return within(F.sum(sum_sq_dev), window) + greatest(between_sum_sq, lit(0.0))


def within(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply ``aggregate`` over ``window`` if given, otherwise leave it as a group aggregate."""
    return aggregate if window is None else aggregate.over(window)


def sample_stddev(
    count: Column, sum_sq_dev: Column, min_value: Column, max_value: Column
) -> Column:
    """Return the sample standard deviation: null if count < 2, exactly 0 for constant values."""
    stddev = when(min_value == max_value, 0.0).otherwise(sqrt(sum_sq_dev / (count - 1)))
    return when(count > 1, stddev)
