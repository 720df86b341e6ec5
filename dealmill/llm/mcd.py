"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark expressions.

See Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant
estimator", 1999. A concentration step refits a group to the half of its points closest to the
previous fit, which never increases the determinant. Steps run from two deterministic initial fits
until convergence, and the fit with the smaller determinant is selected. As in Boudt et al., "The
minimum regularized covariance determinant estimator", 2020, ridge regularization keeps the matrix
invertible when a coordinate is constant over half of a group.

A group's points are never sorted or collected. They are aggregated into narrow distance bins (the
``shell`` column) before the shuffle, and the closest half is computed from those bins, with the
boundary bin partially weighted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count, product, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    struct,
)

from dealmill.llm.corpus import stage

SHELLS_PER_DOUBLING = 32
STANDARD_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    resolutions: Sequence[float],
    min_points: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ``center`` and ``precision`` (row-major inverse covariance) of ``x`` per ``group``.

    ``resolutions`` gives each coordinate's smallest meaningful standard deviation and defines the
    ridge term. Groups with fewer than ``min_points`` points are skipped. A fit has converged once
    a step reduces its log determinant by less than ``tolerance``.
    """
    fits = stage(_compute_initial_fits(points, resolutions, min_points), "fits")
    while not fits.filter("moving").isEmpty():
        updated_fits = _apply_concentration_step(
            points, fits.filter("moving"), resolutions
        )
        updated_fits = updated_fits.withColumn(
            "moving", col("log_det") < col("before") - tolerance
        )
        fits = stage(
            fits.filter("not moving").unionByName(updated_fits.drop("before")), "fits"
        )
    best_fit = min_by(struct("center", "precision"), struct("log_det", "start"))
    return fits.groupBy("group").agg(best_fit.alias("best")).select("group", "best.*")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``, given ``center`` and ``precision``."""
    terms = [
        f"{1 + (i != j)} * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        f" * precision[{i * dimensions + j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    half_value, shape = value / 2, dof / 2
    powers = takewhile(lambda power: power < shape + 2 * half_value + 60, count(shape))
    return math.fsum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _compute_initial_fits(
    points: DataFrame, resolutions: Sequence[float], min_points: int
) -> DataFrame:
    """Compute two diagonal fits per group: one from mean and variance, one from median and IQR.

    Quartiles use values rounded to a grid, which bounds aggregation state regardless of group size.
    """
    axes = range(len(resolutions))
    aggregations = [F.count("*").alias("points")]
    for i, step in enumerate(resolution / 8 for resolution in resolutions):
        quantized = f"rint(x[{i}] / {step}D) * {step}D"
        aggregations += [
            F.expr(f"avg(x[{i}]) AS mean{i}"),
            F.expr(f"stddev_pop(x[{i}]) AS spread{i}"),
            F.expr(f"percentile({quantized}, array(0.25, 0.5, 0.75)) AS quartiles{i}"),
        ]

    def build_diagonal_fit(center_template: str, scale_template: str) -> str:
        centers = ", ".join(center_template.format(i=i) for i in axes)
        precision_entries = ", ".join(
            (
                f"1 / (pow({scale_template.format(i=i)}, 2) + {resolutions[i] ** 2}D)"
                if i == j
                else "0D"
            )
            for i, j in product(axes, axes)
        )
        return f"named_struct('center', array({centers}), 'precision', array({precision_entries}))"

    iqr_scale = f"(quartiles{{i}}[2] - quartiles{{i}}[0]) / {STANDARD_NORMAL_IQR}D"
    classical_fit = build_diagonal_fit("mean{i}", "spread{i}")
    robust_fit = build_diagonal_fit("quartiles{i}[1]", iqr_scale)
    return (
        points.groupBy("group")
        .agg(*aggregations)
        .filter(col("points") >= min_points)
        .selectExpr(
            "group", f"posexplode(array({classical_fit}, {robust_fit})) AS (start, fit)"
        )
        .select("group", "start", "fit.*")
        .withColumns({"log_det": lit(math.inf), "moving": lit(True)})
    )


def _apply_concentration_step(
    points: DataFrame, fits: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    dimensions = len(resolutions)
    moments = {f"m{i}": f"x[{i}]" for i in range(dimensions)}
    for i, j in combinations_with_replacement(range(dimensions), 2):
        moments[f"m{i}_{j}"] = f"x[{i}] * x[{j}]"

    distance_bin = floor(log2(greatest("distance", lit(1e-9))) * SHELLS_PER_DOUBLING)
    bin_stats = (
        points.join(fits, "group")
        .withColumn("distance", squared_distance(dimensions))
        .groupBy(
            "group",
            "start",
            col("log_det").alias("before"),
            distance_bin.alias("shell"),
        )
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"avg({expr}) AS {name}") for name, expr in moments.items()],
        )
    )
    fit_window = Window.partitionBy("group", "start")
    support_size = floor((F.sum("n").over(fit_window) + dimensions + 1) / 2)
    preceding_count = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
    support_moments = (
        bin_stats.withColumn("taken", least("n", support_size - preceding_count))
        .filter(col("taken") > 0)
        .groupBy("group", "start", "before")
        .agg(
            *[F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments]
        )
    )

    # The closest half of a normal sample underestimates the full covariance by this factor.
    consistency_factor = 0.5 / chi_square_cdf(
        chi_square_quantile(0.5, dimensions), dimensions + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {resolutions[i] ** 2 * (i == j)}D"
        for i, j in product(range(dimensions), repeat=2)
    )
    center = array(*[f"m{i}" for i in range(dimensions)]).alias("center")
    inverted = _invert_matrix(f"array({covariance})", dimensions).alias("inverted")
    updated_fits = support_moments.select("group", "start", "before", center, inverted)
    return updated_fits.select("group", "start", "before", "center", "inverted.*")


def _invert_matrix(matrix: str, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse (``precision``) and the input's log determinant (``log_det``).
    """
    row = f"int(cell div {size})"
    column = f"cell % {size}"
    pivot = f"m.precision[k * {size + 1}]"
    outer_product_entry = (
        f"m.precision[{row} * {size} + k] * m.precision[k * {size} + {column}]"
    )
    return F.expr(f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('precision', {matrix}, 'log_det', 0D),
            (m, k) -> named_struct(
                'precision', transform(m.precision, (entry, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN entry / {pivot}
                    WHEN {column} = k THEN -entry / {pivot}
                    ELSE entry - {outer_product_entry} / {pivot} END),
                'log_det', m.log_det + ln({pivot})))""")
