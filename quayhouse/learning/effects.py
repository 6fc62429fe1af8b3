"""An additive model of categorical features with credibility-weighted effects.

A prediction is the overall mean plus one effect per feature. Each effect is its level's mean residual,
shrunk towards zero by Buhlmann's credibility factor n / (n + k), where k is the ratio of within-level
to between-level variance. Rare levels therefore get little weight, unseen levels have no effect, and features
without signal are dropped. Features can have any cardinality because the effects are kept in DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.operators.joins import broadcast_if_small, add_lookup_columns
from quayhouse.scratch import materialize_with_metrics


@dataclass(frozen=True)
class EffectModel:
    mean: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. The prediction is never null."""
        effect_cols = [f"_effect_{i}" for i in range(len(self.effects))]
        for effect_col, (feature, level_effects) in zip(effect_cols, self.effects):
            df = add_lookup_columns(
                df, feature, level_effects, "level", **{effect_col: "effect"}
            )
        prediction = sum(
            (F.coalesce(effect_col, F.lit(0.0)) for effect_col in effect_cols),
            F.lit(self.mean),
        )
        return df.withColumn(output_col, prediction).drop(*effect_cols)


def _estimate_credibility_constant(
    levels, examples, total, squares, level_squares, size_squares
) -> float | None:
    """Estimate k by one-way ANOVA. Return None if the levels differ no more than expected by chance."""
    if levels < 2 or examples <= levels:
        return None
    within_var = max(squares - level_squares, 0.0) / (examples - levels)
    between_var = (
        level_squares - total * total / examples - (levels - 1) * within_var
    ) / (examples - size_squares / examples)
    return within_var / between_var if between_var > 0 else None


def fit_effects(
    examples: DataFrame, target: str, features: Sequence[str], default: float = 0.0
) -> EffectModel:
    """Fit each feature in order to the residuals of the previous ones, using one aggregation per feature.

    `target` is an SQL expression. If there are no training examples, the model predicts `default`.
    """
    mean = examples.selectExpr(f"avg({target})").first()[0]
    model = EffectModel(default if mean is None else mean)
    for feature in features:
        level_stats = (
            model.predict(examples, "_so_far")
            .selectExpr(f"{feature} AS level", f"({target}) - _so_far AS residual")
            .where("level IS NOT NULL")
            .groupBy("level")
            .agg(
                F.expr("CAST(count(1) AS DOUBLE) AS size"),
                F.expr("sum(residual) AS total"),
                F.expr("sum(residual * residual) AS squares"),
            )
        )
        level_stats, metrics = materialize_with_metrics(
            level_stats,
            "levels",
            levels="count(1)",
            examples="sum(size)",
            total="sum(total)",
            squares="sum(squares)",
            level_squares="sum(total * total / size)",
            size_squares="sum(size * size)",
        )
        credibility_k = _estimate_credibility_constant(**metrics)
        if credibility_k is not None:
            level_effects = level_stats.select(
                "level",
                (F.col("total") / (F.col("size") + credibility_k)).alias("effect"),
            )
            model = replace(
                model,
                effects=(
                    *model.effects,
                    (feature, broadcast_if_small(level_effects, metrics["levels"])),
                ),
            )
    return model
