"""Versioned report tables that hold the chart data for each run."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farewright.functions.sql import quoted
from farewright.sources.versions import VersionedFolder

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class ReportStore(VersionedFolder):
    """Versioned storage for a report. Each version holds JSON Lines data for charting tools, plus its schema."""

    def save(self, report_df: DataFrame, version: str | None = None) -> str:
        """Save the report as a new version and return the version name."""
        with self.saving(version) as folder:
            (folder / "schema.json").write_text(report_df.schema.json())
            report_df.write.json(
                (folder / "rows").path, ignoreNullFields=False, **_JSON_OPTIONS
            )
        return folder.name

    def load(self, version: str | None = None) -> DataFrame:
        """Load the given report version (default: latest), with values and types exactly as saved."""
        folder = self.locate(version)
        schema = StructType.fromJson(json.loads((folder / "schema.json").read_text()))
        return self.spark.read.json(
            (folder / "rows").path, schema, mode="FAILFAST", **_JSON_OPTIONS
        )

    def compare_with_latest(
        self, earlier_version: str, key: str, measure: str
    ) -> DataFrame:
        """Compare an earlier version with the latest using a full outer join on `key`.

        Returns the key, `in_earlier`, `in_latest`, `earlier_value` and `latest_value`.
        """
        earlier_df, latest_df = (
            self.load(version).selectExpr(
                quoted(key), f"true AS in_{side}", f"{quoted(measure)} AS {side}_value"
            )
            for side, version in [("earlier", earlier_version), ("latest", None)]
        )
        joined_df = earlier_df.join(latest_df, key, "full").fillna(
            False, ["in_earlier", "in_latest"]
        )
        return joined_df.select(
            quoted(key), "in_earlier", "in_latest", "earlier_value", "latest_value"
        )
