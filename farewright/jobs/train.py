"""The training job: split the data, fit the price model, save it, and evaluate it on the test set."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from farewright.jobs.prepare import MODEL_INPUT
from farewright.jobs.workspace import Workspace
from farewright.market.schemas import PRICE
from farewright.models.least_squares import fit_linear
from farewright.models.linear import LinearModel
from farewright.models.validation import RegressionMetrics, evaluate
from farewright.operators.columns import select_features
from farewright.operators.split import Split, split
from farewright.parameters import Parameters

# Row identifier columns. Any that are present in the input are carried through the split.
_IDENTIFIERS = ("review_id", "shuttle_id", "offer_id")


@dataclass(frozen=True)
class TrainingResult:
    """The model as reloaded from its store, its train/test split, and its test-set metrics."""

    model: LinearModel
    split: Split
    scores: RegressionMetrics


def split_for_training(
    df: DataFrame, parameters: Parameters, keep_columns: bool = False
) -> Split:
    """Select the ids (all columns with `keep_columns`), configured features and price, and split into train/test."""
    passthrough_cols = (
        df.columns
        if keep_columns
        else [name for name in _IDENTIFIERS if name in df.columns]
    )
    features_df = select_features(df, parameters.features, PRICE, passthrough_cols)
    return split(features_df, parameters.test_size, parameters.random_state)


def run_train(
    workspace: Workspace,
    parameters: Parameters,
    df: DataFrame | None = None,
    version: str | None = None,
    keep_columns: bool = False,
) -> TrainingResult:
    """Train on the stored model input, or on any typed DataFrame `df`, and save the model as a new version."""
    splits = split_for_training(
        workspace.read(MODEL_INPUT) if df is None else df, parameters, keep_columns
    )
    models = workspace.models()
    metadata = {
        **asdict(parameters),
        "train_rows": splits.train_rows,
        "test_rows": splits.test_rows,
    }
    model = models.load(
        models.save(
            fit_linear(splits.train, parameters.features, PRICE), version, metadata
        )
    )
    return TrainingResult(model, splits, evaluate(model, splits.test, PRICE))
