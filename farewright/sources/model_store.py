"""Versioned linear models, stored as coefficient tables that any engine can read."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.models.linear import LinearModel
from farewright.sources.versions import VersionedFolder

_TERMS_FILE = "terms.json"
_NOTES_FILE = "notes.json"
_EFFECTS_TABLE = "effects"
_TERM_SCHEMA = "model_version string, term string, term_index int, coefficient double"


class ModelStore(VersionedFolder):
    """Versioned storage for a model. Each version has one JSON line per term, with full-precision coefficients."""

    def save(
        self,
        model: LinearModel,
        version: str | None = None,
        notes: Mapping[str, Any] | None = None,
        effects: DataFrame | None = None,
    ) -> str:
        """Save the model as a new version and return the version name.

        `notes` holds training metadata. `effects` holds the per-group terms, if the model has any.
        """
        with self.saving(version) as folder:
            terms = (
                {
                    "model_version": folder.name,
                    "term": term,
                    "term_index": index,
                    "coefficient": value,
                }
                for index, (term, value) in enumerate(model.terms())
            )
            (folder / _TERMS_FILE).write_text(
                "".join(json.dumps(term) + "\n" for term in terms)
            )
            if notes:
                (folder / _NOTES_FILE).write_text(json.dumps(dict(notes)))
            if effects is not None:
                effects.write.parquet((folder / _EFFECTS_TABLE).path)
        return folder.name

    def load(self, version: str | None = None) -> LinearModel:
        """Load the given model version (default: latest)."""
        folder = self.locate(version)
        intercept, *terms = map(
            json.loads, (folder / _TERMS_FILE).read_text().splitlines()
        )
        coefficients = {term["term"]: term["coefficient"] for term in terms}
        return LinearModel(intercept["coefficient"], coefficients, folder.name)

    def notes(self, version: str | None = None) -> dict[str, Any]:
        """Load the training metadata of the given version (default: latest)."""
        file = self.locate(version) / _NOTES_FILE
        return json.loads(file.read_text()) if file.exists() else {}

    def effects(self, version: str | None = None) -> DataFrame:
        """Load the per-group terms of the given version (default: latest)."""
        return self.spark.read.parquet((self.locate(version) / _EFFECTS_TABLE).path)

    def history(self) -> DataFrame:
        """Return the terms of all committed versions. `is_latest` flags the version that `load` defaults to."""
        paths = [
            (self.locate(version) / _TERMS_FILE).path for version in self.versions()
        ]
        terms_df = self.spark.read.json(paths, _TERM_SCHEMA, mode="FAILFAST")
        return terms_df.withColumn("is_latest", F.col("model_version") == self.latest())
