"""Access to the market tables, stored as `<name>.parquet` in a data directory."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farewright.jobs.delivery import RawInput
from farewright.market import cleaning
from farewright.market.model_input import build_model_input, condensed_model_input
from farewright.market.registry import Registry
from farewright.market.schemas import MODEL_COLUMNS
from farewright.models.moments import Moments, measure
from farewright.session import run_concurrently
from farewright.sources.bundles import unpack_bundle
from farewright.sources.scratch import create_scratch_folder
from farewright.sources.tables import read_in_batches, read_table

# Default number of batches when replaying historical data through an incremental job.
_REPLAY_BATCHES = 3

# Maps each table of raw files to its (file content column, raw input name).
BUNDLES = {
    "company_files": ("file_text", "companies"),
    "review_files": ("file_text", "reviews"),
    "shuttle_files": ("file_bytes", "shuttles"),
}
# A second set of raw inputs, with extra columns, compressed files and multi-sheet workbooks.
EXPORT_BUNDLES = {
    "company_export_files": ("file_bytes", "companies"),
    "review_export_files": ("file_bytes", "reviews"),
    "shuttle_export_files": ("file_bytes", "shuttles"),
}


@dataclass(frozen=True)
class Market:
    """Loader for the tables in `data_dir` and the derived datasets shared by most analyses."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name))

    def deliveries(
        self, name: str, num_batches: int = _REPLAY_BATCHES
    ) -> list[DataFrame]:
        """Split a table into batches for an incremental job."""
        return read_in_batches(self.spark, self._path(name), num_batches)

    def tables(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def clean_shuttles(self) -> DataFrame:
        return cleaning.SHUTTLE_RULES.clean(self.table("shuttles"))

    def cleaned(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the cleaned shuttles, cleaned companies and unmodified reviews."""
        shuttles, companies, reviews = self.tables("shuttles", "companies", "reviews")
        return (
            cleaning.SHUTTLE_RULES.clean(shuttles),
            cleaning.COMPANY_RULES.clean(companies),
            reviews,
        )

    def model_input(self) -> DataFrame:
        return build_model_input(*self.cleaned())

    def condensed_model_input(self) -> DataFrame:
        return condensed_model_input(*self.cleaned())

    def training_moments(self) -> Moments:
        """Compute the means and covariances of the features and price over the full model input."""
        return measure(self.condensed_model_input(), MODEL_COLUMNS)

    def registry(self) -> Registry:
        return Registry(self.table("saved_models"))

    def unpack(self, *bundles: str) -> str:
        """Unpack tables of raw files into a new scratch directory, in the layout the preparation job expects."""
        raw_dir = create_scratch_folder(self.spark, "raw")

        def unpack(bundle: str) -> None:
            content_column, input_name = (BUNDLES | EXPORT_BUNDLES)[bundle]
            unpack_bundle(self.table(bundle), content_column, f"{raw_dir}/{input_name}")

        run_concurrently(self.spark, *(partial(unpack, bundle) for bundle in bundles))
        return raw_dir

    def raw_input(self, bundle: str) -> RawInput:
        """Unpack one of the `BUNDLES` into a new directory and return its `RawInput`."""
        _, input_name = BUNDLES[bundle]
        return RawInput.named(input_name, f"{self.unpack(bundle)}/{input_name}")

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
