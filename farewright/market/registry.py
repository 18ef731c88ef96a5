"""Model registry: a table with one row per saved price model, exported by external training runs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farewright.errors import NotStoredError
from farewright.functions.sql import as_double, column, is_finite, quoted
from farewright.models.linear import LinearModel
from farewright.operators.columns import require_columns
from farewright.operators.joins import balanced_join
from farewright.operators.ranking import with_asof_value
from farewright.sources.model_store import ModelStore
from farewright.sources.scratch import materialize

_COEFFICIENT_PREFIX = "coef_"
_VERSIONS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Registry:
    """A table with `model_version`, `saved_at`, `finished`, `intercept` and one `coef_` column per feature.

    A null coefficient means that the version doesn't use the feature. Unfinished saves are ignored.
    """

    table: DataFrame

    def __post_init__(self):
        require_columns(
            self.table,
            ["model_version", "saved_at", "finished", "intercept"],
            "The registry",
        )

    def load(self, version: str | None = None) -> LinearModel:
        """Load the given version, defaulting to the latest (the one whose name sorts last)."""
        candidates = self.table.filter("finished")
        if version is not None:
            candidates = candidates.filter(F.col("model_version") == version)
        row = candidates.orderBy(F.desc("model_version")).first()
        if row is None:
            raise NotStoredError(
                f"The registry has no finished model {version or ''}".rstrip()
            )
        return model_from_row(row)

    def copy_to(self, store: ModelStore) -> None:
        """Copy every finished version that is missing from `store`, preserving version names."""
        existing_versions = set(store.versions())
        for row in self.table.filter("finished").toLocalIterator():
            if row.model_version not in existing_versions:
                store.save(model_from_row(row), row.model_version)

    def predict_with_each(self, df: DataFrame) -> DataFrame:
        """Return each input row once per finished version, with its `model_version` and `prediction`.

        The versions stay in a DataFrame and are joined in blocks, so this scales to any number of versions.
        """
        finished = self.table.filter("finished")
        n_blocks = finished.count() // _VERSIONS_PER_BLOCK + 1
        models = finished.selectExpr(
            f"pmod(hash(model_version), {n_blocks}) AS _block", *self._model_columns()
        )
        replicated = df.withColumn(
            "_wanted", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        joined = balanced_join(
            replicated, models, "_wanted", "_block", few_is_even=True
        )
        predictions = self._with_prediction(joined).withColumn(
            "model_version", F.col("_version")
        )
        return predictions.drop("_wanted", *models.columns)

    def predict_as_of(
        self, df: DataFrame, timestamp_col: str, saves_per_pass: int = 100_000
    ) -> DataFrame:
        """Add the latest `model_version` as of each row's timestamp, and that version's `prediction`.

        Both are null if the timestamp is null or precedes the first save. The prediction is also null if a
        feature used by that version is not finite. Saves with a null timestamp or version name are ignored.

        Each query plan holds at most `saves_per_pass` saves; a longer history takes several passes over the data.
        """
        require_columns(df, [timestamp_col])
        models = self.table.selectExpr(*self._model_columns())
        versioned = df.withColumn("model_version", F.lit(None).cast("string"))
        event_micros = F.unix_micros(column(timestamp_col))
        for pass_index, timeline in enumerate(self._timelines(saves_per_pass)):
            versioned = with_asof_value(
                materialize(versioned) if pass_index else versioned,
                event_micros,
                timeline,
                "_latest",
            )
            versioned = versioned.withColumn(
                "model_version", F.greatest("model_version", "_latest")
            ).drop("_latest")
        joined = balanced_join(versioned, models, "model_version", "_version", "left")
        return self._with_prediction(joined).drop(*models.columns)

    def _features(self) -> list[str]:
        return [
            name.removeprefix(_COEFFICIENT_PREFIX)
            for name in self.table.columns
            if name.startswith(_COEFFICIENT_PREFIX)
        ]

    def _model_columns(self) -> list[str]:
        weights = (
            f"{quoted(_COEFFICIENT_PREFIX + name)} AS _weight{index}"
            for index, name in enumerate(self._features())
        )
        return ["model_version AS _version", "intercept AS _intercept", *weights]

    def _with_prediction(self, joined: DataFrame) -> DataFrame:
        require_columns(joined, self._features())
        terms = ["_intercept"]
        for index, value in enumerate(map(as_double, self._features())):
            weight = f"_weight{index}"
            terms.append(
                f"CASE WHEN {weight} IS NULL THEN 0 WHEN {is_finite(value)} THEN {weight} * {value} END"
            )
        return joined.withColumn("prediction", F.expr(" + ".join(terms)))

    def _timelines(self, page_size: int) -> Iterator[dict[int, str]]:
        """Yield a dict per page of saves, mapping each save time (microseconds) to the page's latest version so far."""
        finished = self.table.filter("finished").selectExpr(
            "unix_micros(saved_at) AS micros", "model_version"
        )
        saves = finished.dropna().toLocalIterator()
        while page := sorted(islice(saves, page_size)):
            timestamps, versions = zip(*page)
            yield dict(zip(timestamps, accumulate(versions, max)))


def model_from_row(row: Row) -> LinearModel:
    """Build a `LinearModel` from a registry row."""
    coefficients = {
        name.removeprefix(_COEFFICIENT_PREFIX): value
        for name, value in row.asDict().items()
        if name.startswith(_COEFFICIENT_PREFIX) and value is not None
    }
    return LinearModel(row.intercept, coefficients, row.model_version)
