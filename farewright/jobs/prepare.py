"""The preparation job: build the cleaned companies, cleaned shuttles and model input from raw files."""

import logging
from collections.abc import Collection
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from farewright.errors import BadInputError, MissingColumnError, NotStoredError
from farewright.jobs.delivery import Delivery, RawInput
from farewright.jobs.workspace import Workspace
from farewright.market import cleaning
from farewright.market.cleaning import CleaningRules
from farewright.market.model_input import build_model_input
from farewright.session import run_concurrently
from farewright.sources.scratch import temporary_scratch
from farewright.sources.tables import write_table

CLEAN_COMPANIES = "clean_companies"
CLEAN_SHUTTLES = "clean_shuttles"
MODEL_INPUT = "model_input"
TABLES = (CLEAN_COMPANIES, CLEAN_SHUTTLES, MODEL_INPUT)

logger = logging.getLogger(__name__)


@temporary_scratch()
def run_prepare(
    workspace: Workspace,
    delivery: Delivery,
    strict: bool = False,
    version: str | None = None,
    reuse: Collection[str] = (),
) -> None:
    """Read the raw inputs, quarantine bad records with their rejection reasons, and overwrite the three tables.

    With `strict`, bad input fails the job before any table is modified, as a fully rejected input does (see
    `Delivery`). Tables in `reuse` are used as stored, and raw files needed only by those tables are skipped.
    """
    spark = workspace.spark

    def read_valid_rows(source: RawInput) -> DataFrame:
        raw = source.read(spark).set_rejects_aside(
            rejects_path := workspace.rejects_path(source.name), strict
        )
        logger.info("%s: %s", source.name, raw.tally)
        if raw.tally.is_wholly_rejected and (
            delivery.must_load or _has_model_input(workspace)
        ):
            error_type = (
                MissingColumnError if raw.tally.absent_columns else BadInputError
            )
            raise error_type(
                f"Nothing of {source.name} can be loaded: {raw.tally}. The reasons are listed in {rejects_path}"
            )
        return source.with_plain_ids(raw.accepted())

    def load_clean_table(
        table: str, source: RawInput, rules: CleaningRules
    ) -> DataFrame:
        return (
            workspace.read(table)
            if table in reuse
            else clean_and_report(workspace, rules, read_valid_rows(source), strict)
        )

    if set(TABLES) <= set(reuse):
        return
    companies, shuttles, reviews = run_concurrently(
        spark,
        lambda: load_clean_table(
            CLEAN_COMPANIES, delivery.companies, cleaning.COMPANY_RULES
        ),
        lambda: load_clean_table(
            CLEAN_SHUTTLES, delivery.shuttles, cleaning.SHUTTLE_RULES
        ),
        lambda: None if MODEL_INPUT in reuse else read_valid_rows(delivery.reviews),
    )
    tables = {CLEAN_COMPANIES: companies, CLEAN_SHUTTLES: shuttles}
    if reviews is not None:
        tables[MODEL_INPUT] = build_model_input(shuttles, companies, reviews)
    run_concurrently(
        spark,
        *(
            partial(workspace.write, name, df, version)
            for name, df in tables.items()
            if name not in reuse
        ),
    )
    if not _has_model_input(workspace):
        logger.warning(
            "The model input is empty: no joined row has a value in every column, unknown ones included"
        )


def clean_and_report(
    workspace: Workspace, rules: CleaningRules, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Clean a table and write unparseable numbers to a rejects table. With `strict`, raise if there are any."""
    cleaned_df = rules.clean(raw_df)
    path = workspace.rejects_path(f"{rules.table}_numbers")
    rejects_df = write_table(
        rules.unreadable_numbers(raw_df).selectExpr(
            "*", "'unreadable_number' AS reason"
        ),
        path,
    )
    if strict and (reject := rejects_df.first()):
        raise BadInputError(
            f"{rules.table}.{reject.column_name} holds {reject.raw_text!r}. All such texts are in {path}"
        )
    return cleaned_df


def _has_model_input(workspace: Workspace) -> bool:
    with suppress(NotStoredError):
        return not workspace.read(MODEL_INPUT).isEmpty()
    return False
