"""Additive models over categorical features, with one coefficient (effect) per feature level.

Training rows are first aggregated into one weighted row per combination of levels, which gives the
same fit. Effects are stored in a DataFrame, one row per level, to support any cardinality. Each
iteration backfits all of them at once with a Newton step, halving the step size if it overshoots.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    expr,
    inline,
    lit,
    log,
    struct,
)

from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table

# Training stops when the next step's expected loss reduction per row falls below this threshold.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class _Family:
    """SQL expressions over the linear predictor ``total``, mean ``label`` and ``fitted`` mean.

    The L2 ``penalty`` shrinks each effect toward 0 about as much as four zero-effect rows would.
    """

    start: str
    fitted: str
    curvature: str
    loss: str
    penalty: float


_LOGISTIC = _Family(
    start="ln((sum(weight * label) + 0.5) / (sum(weight * (1 - label)) + 0.5))",
    fitted="1 / (1 + exp(-total))",
    curvature="fitted * (1 - fitted)",
    loss="log1p(exp(-abs(total))) + greatest(total, 0) - label * total",
    penalty=1.0,
)
_LEAST_SQUARES = _Family(
    start="sum(weight * label) / sum(weight)",
    fitted="total",
    curvature="1D",
    loss="pow(label - total, 2) / 2",
    penalty=4.0,
)


def _feature_level(feature: str) -> Column:
    """Encode a level as ``feature=value``. Null is its own level, encoded as just ``feature``."""
    return concat_ws("=", lit(feature), col(feature).cast("string"))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept, the ``effect`` per ``level``, and an inverse link function."""

    features: Sequence[str]
    intercept: float
    effects: DataFrame
    finish: Callable[[Column], Column]

    def with_effects(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Join the effects table once per feature; return the result and its effect columns."""
        effects = []
        for feature in self.features:
            level_col = f"_{feature}_level"
            effect_col = f"_{feature}_effect"
            lookup_df = self.effects.toDF(level_col, effect_col)
            df = df.join(lookup_df, _feature_level(feature) == col(level_col), "left")
            effects.append(coalesce(effect_col, lit(0.0)))
        return df, effects

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen feature levels have an effect of 0."""
        joined_df, effects = self.with_effects(df)
        return joined_df.select(
            *df.columns, self.finish(sum(effects) + self.intercept).alias(output_col)
        )


def _compute_gradients(
    training_df: DataFrame, model: AdditiveModel, family: _Family
) -> tuple[DataFrame, Row]:
    """Return per-level gradient statistics and a row of loss, intercept step and expected gain."""
    joined_df, effects = model.with_effects(training_df)
    terms = (
        struct(_feature_level(feature).alias("level"), effect.alias("effect"))
        for feature, effect in zip(model.features, effects)
    )
    gradients_df = (
        joined_df.withColumn("total", sum(effects) + model.intercept)
        .withColumn("fitted", expr(family.fitted))
        .select("label", "weight", "total", "fitted", inline(array(*terms)))
        .groupBy("level", "effect")
        .agg(
            expr("sum(weight * (label - fitted)) AS residual"),
            expr(f"sum(weight * {family.curvature}) AS curvature"),
            expr(f"sum(weight * ({family.loss})) AS loss"),
        )
    )
    gradients_df = materialize(gradients_df, "effects")
    penalty = f"{family.penalty}D"
    metrics_df = gradients_df.selectExpr(
        f"sum(loss) / {len(effects)} + {penalty} * sum(effect * effect) / 2 AS loss",
        "try_divide(sum(residual), sum(curvature)) AS shift",
        f"sum(pow(residual - {penalty} * effect, 2) / (curvature + {penalty})) / 2 AS gain",
    )
    return gradients_df, metrics_df.first()


def _fit(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    family: _Family,
    inverse_link: Callable[[Column], Column],
) -> AdditiveModel:
    training_df = df.groupBy(*features).agg(
        avg(target).alias("label"), count("*").alias("weight")
    )
    training_df = materialize(training_df, "training")
    row_count, initial_intercept = training_df.selectExpr(
        "sum(weight)", family.start
    ).first()
    empty_effects_df = literal_table(
        df.sparkSession, [], {"level": "string", "effect": "double"}
    )
    model = AdditiveModel(
        features, initial_intercept or 0.0, empty_effects_df.limit(0), inverse_link
    )
    if not row_count:
        return model

    (gradients_df, metrics), step_size = (
        _compute_gradients(training_df, model, family),
        1.0,
    )
    while step_size * metrics.gain > _TOLERANCE * row_count:
        effect = col("effect")
        curvature = col("curvature")
        # The intercept absorbs the shared residual; otherwise every feature would correct for it.
        neg_gradient = (
            col("residual") - curvature * metrics.shift - family.penalty * effect
        )
        effects_df = gradients_df.select(
            "level", effect + step_size * neg_gradient / (curvature + family.penalty)
        )
        trial_model = replace(
            model,
            intercept=model.intercept + step_size * metrics.shift,
            effects=effects_df,
        )
        trial_gradients_df, trial_metrics = _compute_gradients(
            training_df, trial_model, family
        )
        insufficient_decrease = (
            metrics.loss - trial_metrics.loss < step_size * metrics.gain / 2
        )
        if trial_metrics.loss < metrics.loss:
            model = trial_model
            gradients_df = trial_gradients_df
            metrics = trial_metrics
        if insufficient_decrease:
            step_size /= 2
    return model


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label_col: str
) -> AdditiveModel:
    """Fit a logistic regression for the probability that the boolean ``label_col`` is true.

    With no training rows, the model predicts 0.5.
    """
    target = col(label_col).cast("double")
    return _fit(df, features, target, _LOGISTIC, lambda logit: 1 / (1 + exp(-logit)))


def fit_log_linear_regression(
    df: DataFrame, features: Sequence[str], label_col: str
) -> AdditiveModel:
    """Fit a regression on the log of a positive ``label_col``, making effects multiplicative.

    For long-tailed labels this estimates the median, which keeps the absolute error small.
    With no training rows, the model predicts 1.
    """
    return _fit(df, features, log(label_col), _LEAST_SQUARES, exp)
