"""An MLlib random forest, used as a non-linear challenger to the linear price model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from farewright.operators.columns import require_columns
from farewright.sources.versions import VersionedFolder


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int,
    n_trees: int = 10,
    max_depth: int = 7,
) -> PipelineModel:
    """Train a random forest on all rows. The model's `transform` adds `tree_prediction`.

    All trees are trained together in one pass per level, whereas boosting would repeat those passes for every tree.
    """
    require_columns(df, [*features, label])
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        predictionCol="tree_prediction",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    return PipelineModel([assembler, forest.fit(assembler.transform(df))])


class ForestStore(VersionedFolder):
    """Versioned storage for a random forest model, in MLlib's native format."""

    def save(self, forest: PipelineModel, version: str | None = None) -> str:
        """Save the forest as a new version and return the version name."""
        with self.saving(version) as folder:
            forest.save((folder / "forest").path)
        return folder.name

    def load(self, version: str | None = None) -> PipelineModel:
        """Load the given version, defaulting to the latest."""
        return PipelineModel.load((self.locate(version) / "forest").path)
