"""Generalized linear model with group effects for industry, client or rep.

Coefficients for numeric and low-cardinality categorical features are fitted by Newton's method on
the full training set, with one aggregation per iteration until convergence. Free-text and ID
columns have too many distinct values for a coefficient vector, so their effects are estimated from
a single aggregation of the residuals and shrunk towards 0. The fitted model is stored as a few
tables, and scoring uses column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, exp, isnotnull, lit

from dealmill.functions.columns import ColumnOrName, as_column, clamp, lookup_value
from dealmill.operators.joins import lookup_join
from dealmill.operators.rows import literal_rows
from dealmill.sources.store import Draft, StoreSnapshot

LINEAR, LOGISTIC = "gaussian", "binomial"
INTERCEPT = "intercept"
RIDGE = 0.1
INTERCEPT_RIDGE = 1e-3
TOLERANCE = 1e-6
MAX_STEPS = 100
MAX_MARGIN = 30.0


@dataclass(frozen=True)
class ModelSpec:
    """Model family and feature definitions.

    ``numbers`` are numeric features, with nulls imputed as 0. ``categories`` must have low
    cardinality (e.g. programs). ``shrinkage`` maps each high-cardinality column to the total row
    weight at which a group retains half of its observed effect. ``row_key`` identifies each row.
    """

    family: str
    numbers: Mapping[str, Column]
    categories: Mapping[str, ColumnOrName] = field(default_factory=dict)
    shrinkage: Mapping[str, float] = field(default_factory=dict)
    row_key: str = "deal_id"

    def number(self, name: str) -> Column:
        return coalesce(self.numbers[name], lit(0.0))

    def level(self, name: str) -> Column:
        return as_column(self.categories[name]).cast("string")

    def evidence(self) -> Column:
        """Return the row's IRLS weight (Fisher information), given its ``prediction``."""
        probability = col("prediction")
        return probability * (1 - probability) if self.family == LOGISTIC else lit(1.0)


@dataclass(frozen=True)
class RegressionModel:
    """A fitted model, with ``coefficients`` keyed by ``<feature>`` or ``<category>=<level>``."""

    recipe: ModelSpec
    coefficients: dict[str, float]
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, spec: ModelSpec, train_df: DataFrame, draft: Draft) -> RegressionModel:
        """Fit a model to the ``label`` column of ``train_df`` and write it to ``draft``.

        Raises ``ArithmeticError`` if the coefficients do not converge.
        """
        model = cls(spec, _fit_coefficients(spec, train_df), {})
        terms = [
            {"term": term, "coefficient": value}
            for term, value in model.coefficients.items()
        ]
        draft.replace("coefficients", literal_rows(draft.spark, terms))

        residual = col("label") - col("prediction")
        for key, shrinkage in spec.shrinkage.items():
            effect = F.sum(residual) / (F.sum(spec.evidence()) + shrinkage)
            groups = model.predict(train_df).filter(isnotnull(key)).groupBy(key)
            model.effects[key] = draft.replace(
                f"{key}_effects", groups.agg(effect.alias("effect"))
            )
        return model

    @classmethod
    def load(cls, spec: ModelSpec, snapshot: StoreSnapshot) -> RegressionModel:
        effects = {key: snapshot.read(f"{key}_effects") for key in spec.shrinkage}
        return cls(spec, dict(snapshot.read("coefficients").collect()), effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. Unseen categories and IDs have an effect of 0."""
        scored = df.withColumn("margin", self._shared_margin())
        for key, effects in self.effects.items():
            scored = (
                lookup_join(
                    scored,
                    effects,
                    key,
                    "left",
                    spread_by=self.recipe.row_key,
                    profile=df,
                )
                .withColumn("margin", col("margin") + coalesce("effect", lit(0.0)))
                .drop("effect")
            )
        margin = clamp("margin", -MAX_MARGIN, MAX_MARGIN)
        prediction = (
            1 / (1 + exp(-margin)) if self.recipe.family == LOGISTIC else margin
        )
        return scored.select(*df.columns, prediction.alias("prediction"))

    def _shared_margin(self) -> Column:
        margin = lit(self.coefficients[INTERCEPT])
        for name in self.recipe.numbers:
            margin += self.recipe.number(name) * self.coefficients.get(name, 0.0)
        for name in self.recipe.categories:
            level_coefs = {
                term.removeprefix(f"{name}="): value
                for term, value in self.coefficients.items()
                if term.startswith(f"{name}=")
            }
            if level_coefs:
                margin += coalesce(
                    lookup_value(self.recipe.level(name), level_coefs), lit(0.0)
                )
        return margin


def _fit_coefficients(spec: ModelSpec, train_df: DataFrame) -> dict[str, float]:
    features = [lit(1.0), *map(spec.number, spec.numbers)]
    residual = col("label") - col("prediction")
    weight = spec.evidence()
    levels = [concat(lit(f"{name}="), spec.level(name)) for name in spec.categories]
    aggregates = [
        array(*[F.sum(residual * x) for x in features]).alias("gradient"),
        array(*[F.sum(weight * x * y) for x in features for y in features]).alias(
            "curvature"
        ),
    ]
    coefficients = {INTERCEPT: 0.0}
    for _ in range(MAX_STEPS):
        scored = RegressionModel(spec, coefficients, {}).predict(train_df)
        step = _newton_step(
            spec, coefficients, scored.groupBy(*levels).agg(*aggregates).collect()
        )
        coefficients = {
            term: coefficients.get(term, 0.0) + delta for term, delta in step.items()
        }
        if all(abs(delta) < TOLERANCE for delta in step.values()):
            return coefficients
    raise ArithmeticError(f"the regression did not converge in {MAX_STEPS} steps")


def _newton_step(
    spec: ModelSpec, coefficients: Mapping[str, float], groups: list[Row]
) -> dict[str, float]:
    """Compute a ridge-regularized Newton update from per-group gradients and Hessians.

    Within a group, each of its levels has a one-hot indicator of 1 and reuses the intercept's sums.
    """
    shared_terms = [INTERCEPT, *spec.numbers]
    num_keys = len(spec.categories)
    terms = shared_terms + sorted(
        {level for row in groups for level in row[:num_keys] if level}
    )
    term_to_index = {term: i for i, term in enumerate(terms)}
    ridge = np.array([INTERCEPT_RIDGE] + [RIDGE] * (len(terms) - 1))
    gradient = -ridge * [coefficients.get(term, 0.0) for term in terms]
    hessian = np.diag(ridge)
    for row in sorted((row for row in groups if row.gradient[0] is not None), key=str):
        levels = [level for level in row[:num_keys] if level]
        term_idx = [term_to_index[term] for term in shared_terms + levels]
        feature_idx = [*range(len(shared_terms)), *[0] * len(levels)]
        gradient[term_idx] += np.array(row.gradient)[feature_idx]
        group_hessian = np.reshape(row.curvature, (len(shared_terms), -1))
        hessian[np.ix_(term_idx, term_idx)] += group_hessian[
            np.ix_(feature_idx, feature_idx)
        ]
    return dict(zip(terms, np.linalg.solve(hessian, gradient).tolist()))
