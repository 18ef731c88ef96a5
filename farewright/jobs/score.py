"""The scoring job: price a batch of offers with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.jobs.workspace import Workspace
from farewright.market.offers import deduplicate_offers
from farewright.market.registry import Registry
from farewright.models.linear import try_predict
from farewright.session import run_concurrently
from farewright.sources.model_store import ModelStore
from farewright.sources.scratch import materialize, temporary_scratch
from farewright.sources.tables import write_table

PRICED_OFFERS = "priced_offers"


def run_score(
    workspace: Workspace,
    offers: DataFrame,
    models: ModelStore | Registry | None = None,
    version: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score and deduplicate offers with the given or latest model version, by default from the workspace's store.

    Overwrites and returns two tables: the priced offers, and those rejected because a model feature
    is null, NaN or infinite. The `missing_features` column lists the invalid features.
    """
    model = (workspace.models() if models is None else models).load(version)
    predictions = try_predict(model, offers).withColumn(
        "model_version", F.lit(model.version)
    )
    is_priced = F.col("prediction").isNotNull()
    with temporary_scratch():
        scored_df = materialize(
            deduplicate_offers(
                predictions, "model_version", "prediction", "missing_features"
            )
        )
        priced_df, rejects_df = run_concurrently(
            workspace.spark,
            lambda: workspace.write(
                PRICED_OFFERS, scored_df.filter(is_priced).drop("missing_features")
            ),
            lambda: write_table(
                scored_df.filter(~is_priced).drop("prediction"),
                workspace.rejects_path("offers"),
            ),
        )
    return priced_df, rejects_df
