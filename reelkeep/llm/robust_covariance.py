"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

The MCD estimate is the mean and covariance of the fraction of a group's rows (the support) whose
covariance has the smallest determinant, which makes it robust to outliers. It is computed with
concentration steps (C-steps): compute each row's distance from the current estimate, keep the
nearest rows and re-estimate, which never increases the determinant (Rousseeuw and Van Driessen,
1999). A variance floor regularizes the covariance so that it stays invertible when a feature is
constant across most rows (Boudt et al., 2020).

Each step is one pass over all rows. Tasks pre-aggregate moments into narrow distance buckets, so a
group of any size shuffles a bounded number of rows, and the estimates stay in a DataFrame.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from reelkeep.operators.skew import HotKeys
from reelkeep.storage.scratch import Scratch

MAX_BROADCAST_GROUPS = 20_000
_SHELLS_PER_LOG_UNIT = 50

GroupJoiner = Callable[[DataFrame], DataFrame]


def make_group_joiner(df: DataFrame, n_groups: int) -> GroupJoiner:
    """Return a function that left-joins ``df`` to a lookup table of one or two rows per ``group``.

    The lookup table is broadcast if there are few enough groups. Otherwise hot keys are salted.
    """
    if n_groups <= MAX_BROADCAST_GROUPS:
        return lambda lookup_df: df.join(broadcast(lookup_df), "group", "left")
    hot_keys = HotKeys.find(df, ["group"])
    return lambda lookup_df: hot_keys.join(df, lookup_df, "left")


def add_robust_distances(
    df: DataFrame,
    n_groups: int,
    min_stddevs: Sequence[float],
    scratch: Scratch,
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of each ``vector`` from its ``group``'s estimate.

    Rows with a null vector are excluded from the fit and get a null distance. ``n_groups`` is an
    upper bound on the number of groups, and ``min_stddevs`` holds each feature's minimum standard
    deviation. The search is initialized from both the empirical estimate and the medians, and
    converges when no log-determinant decreases by more than ``tolerance``. The initialization with
    the lower final determinant is used.
    """
    n_dims = len(min_stddevs)
    vectors_df = df.filter(col("vector").isNotNull()).select("group", "vector")
    join_estimates = make_group_joiner(vectors_df, n_groups)
    estimates_df = _compute_initial_estimates(vectors_df, min_stddevs)
    gain = float("inf")
    while gain > tolerance:
        moments_df = _compute_support_moments(
            join_estimates(estimates_df), n_dims, support_fraction
        )
        updated_df = _estimate_from_moments(
            moments_df, min_stddevs, _consistency_factor(n_dims, support_fraction)
        )
        previous_df = estimates_df
        estimates_df, metrics = scratch.save_measured(
            updated_df, gain=F.max(col("log_det_before") - col("log_det"))
        )
        scratch.discard(previous_df)
        gain = metrics["gain"] or 0.0
    best = min_by(struct("center", "precision"), struct("log_det", "start")).alias(
        "best"
    )
    best_df = estimates_df.groupBy("group").agg(best).select("group", "best.*")
    distance = when(col("vector").isNotNull(), sqrt(_squared_distance(n_dims)))
    return make_group_joiner(df, n_groups)(best_df).select(
        *df.columns, distance.alias("distance")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(n_dims: int, support_fraction: float) -> float:
    """Return the factor that scales the support covariance to the full one for normal data."""
    cutoff = chi_square_quantile(support_fraction, n_dims)
    return support_fraction / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (cutoff / (n_dims + 2)) ** (1 / 3)
    )


def _moment_terms(n_dims: int) -> dict[str, str]:
    """Map column names to the SQL terms whose means are the first and second moments."""
    pairs = combinations_with_replacement(range(n_dims), 2)
    return {f"m_{i}": f"vector[{i}]" for i in range(n_dims)} | {
        f"m_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs
    }


def _squared_distance(n_dims: int) -> Column:
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return expr(f"greatest(0d, {' + '.join(terms)})")


def _compute_initial_estimates(
    df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    n_dims = len(min_stddevs)
    summary_df = df.groupBy("group").agg(
        *(
            expr(f"avg({term}) AS {name}")
            for name, term in _moment_terms(n_dims).items()
        ),
        array(
            *(percentile_approx(col("vector")[i], 0.5, 1000) for i in range(n_dims))
        ).alias("medians"),
    )
    diagonal_precision = [
        stddev**-2 if i == j else 0.0
        for i, stddev in enumerate(min_stddevs)
        for j in range(n_dims)
    ]
    initial_estimates = array(
        struct(lit(0).alias("start"), "center", "precision"),
        struct(
            lit(1).alias("start"),
            col("medians").alias("center"),
            lit(diagonal_precision).alias("precision"),
        ),
    )
    return _estimate_from_moments(summary_df, min_stddevs, 1.0).select(
        "group", inline(initial_estimates), lit(float("inf")).alias("log_det")
    )


def _compute_support_moments(
    df: DataFrame, n_dims: int, support_fraction: float
) -> DataFrame:
    """Compute the moments of each group's nearest rows. The boundary bucket gets partial weight."""
    moment_terms = _moment_terms(n_dims)
    bucket = floor(log1p(_squared_distance(n_dims)) * _SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    buckets_df = df.groupBy("group", "start", bucket).agg(
        count("*").alias("n"),
        F.max("log_det").alias("log_det"),
        *(expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()),
    )
    window = Window.partitionBy("group", "start")
    support_size = ceil(F.sum("n").over(window) * support_fraction)
    n_preceding = F.sum("n").over(window.orderBy("shell")) - col("n")
    return (
        buckets_df.withColumn(
            "weight", least(lit(1.0), (support_size - n_preceding) / col("n"))
        )
        .filter("weight > 0")
        .groupBy("group", "start")
        .agg(
            F.max("log_det").alias("log_det_before"),
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moment_terms
            ),
        )
    )


def _estimate_from_moments(
    moments_df: DataFrame, min_stddevs: Sequence[float], scale: float
) -> DataFrame:
    """Replace the moment columns with ``center``, ``precision`` (row-major) and ``log_det``."""
    n_dims = len(min_stddevs)
    covariance = ", ".join(
        f"{scale}d * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) + {stddev**2 if i == j else 0}d"
        for i, stddev in enumerate(min_stddevs)
        for j in range(n_dims)
    )
    # In-place Gauss-Jordan elimination. The product of the pivots is the determinant.
    pivot = f"m.cells[k * {n_dims + 1}]"
    inverse = expr(f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('cells', array({covariance}), 'log_det', 0d),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, i) -> CASE
                    WHEN i = k * {n_dims + 1} THEN 1 / cell
                    WHEN i div {n_dims} = k THEN cell / {pivot}
                    WHEN i % {n_dims} = k THEN -cell / {pivot}
                    ELSE cell - m.cells[i - i % {n_dims} + k] * m.cells[k * {n_dims} + i % {n_dims}]
                        / {pivot}
                END),
                'log_det', m.log_det + ln({pivot})))
    """)
    center = array(*(f"m_{i}" for i in range(n_dims)))
    return (
        moments_df.withColumns({"center": center, "inverted": inverse})
        .withColumns(
            {"precision": col("inverted.cells"), "log_det": col("inverted.log_det")}
        )
        .drop("inverted", *_moment_terms(n_dims))
    )
