"""A fitted linear model, and batch scoring with one or more models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions.missing import all_finite, non_finite_column_names
from farewright.functions.sql import as_double, number
from farewright.operators.columns import require_columns

INTERCEPT = "intercept"

# Keeps the metrics of one scan within Spark's 100-field limit for whole-stage codegen.
_MODELS_PER_SCAN = 30


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature. Features are matched by name; booleans are cast to 0 or 1."""

    intercept: float
    coefficients: Mapping[str, float]
    version: str | None = field(default=None, compare=False)

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)

    def terms(self) -> list[tuple[str, float]]:
        """Return (term, coefficient) pairs, starting with the intercept."""
        return [(INTERCEPT, self.intercept), *self.coefficients.items()]

    def formula(self) -> Column:
        """Build the prediction expression without validating the features."""
        products = (
            f"{number(float(weight))} * {as_double(name)}"
            for name, weight in self.coefficients.items()
        )
        return F.expr(" + ".join([number(float(self.intercept)), *products]))


def predict(
    model: LinearModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column. A null, NaN or infinite feature fails the job with an error naming the feature."""
    require_columns(df, model.features)
    error_message = F.concat(
        F.lit("Can't predict from missing or infinite "),
        non_finite_column_names(model.features),
    )
    return df.withColumn(
        output_col,
        F.when(all_finite(model.features), model.formula()).otherwise(
            F.raise_error(error_message)
        ),
    )


def try_predict(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add `prediction` and `missing_features`. The prediction is null exactly when a feature is listed as missing."""
    require_columns(df, model.features)
    return df.withColumns(
        {
            "prediction": F.when(all_finite(model.features), model.formula()),
            "missing_features": non_finite_column_names(model.features),
        }
    )


def apply_models_in_batches(
    models: Sequence[LinearModel],
    df: DataFrame,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply `transform` to each batch of models' predictions, with one scan per batch, and union the results.

    `transform` receives `df` with one prediction column per model, and the list of those column names.
    Its result must identify each model by its position in that list, in a `model_index` column.
    """
    require_columns(df, {name for model in models for name in model.features})
    if not models:
        return apply_models_in_batches([LinearModel(0.0, {})], df, transform).limit(0)

    def process_batch(offset: int) -> DataFrame:
        batch = models[offset : offset + _MODELS_PER_SCAN]
        predictions = {
            f"_prediction{i}": model.formula() for i, model in enumerate(batch)
        }
        result = transform(df.withColumns(predictions), list(predictions))
        return result.withColumn("model_index", F.col("model_index") + offset)

    return reduce(
        DataFrame.union, map(process_batch, range(0, len(models), _MODELS_PER_SCAN))
    )
