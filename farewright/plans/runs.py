"""Plans that run the batch jobs end to end in a given or scratch workspace and return their stored outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.metrics import SCORE_SCHEMA
from farewright.jobs.delivery import Delivery
from farewright.jobs.prepare import CLEAN_SHUTTLES, MODEL_INPUT, TABLES
from farewright.jobs.promote import retrain_and_promote
from farewright.jobs.report import (
    CAPACITY_BY_TYPE,
    CONFUSION_MATRIX,
    GROUP_MEANS,
    REPORTS,
)
from farewright.jobs.run import run_jobs
from farewright.jobs.score import run_score
from farewright.jobs.train import TrainingResult, run_train
from farewright.jobs.workspace import Workspace
from farewright.market.offers import complete_offers
from farewright.market.schemas import PRICE
from farewright.models.linear import predict
from farewright.operators.joins import balanced_join
from farewright.operators.profile import union_tables
from farewright.operators.split import SPLIT_COLUMN
from farewright.parameters import load_parameters
from farewright.plans.inputs import BUNDLES, EXPORT_BUNDLES, Market
from farewright.session import run_concurrently
from farewright.sources.tables import create_small_table


def job_prepare(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run the preparation job on the raw files and return the stored model input."""
    workspace = Workspace.or_scratch(spark, workspace)
    run_jobs(
        workspace,
        Market(spark, data_dir).unpack(*BUNDLES),
        jobs=["prepare"],
        strict=strict,
    )
    return workspace.read(MODEL_INPUT)


def job_prepare_inferred(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the preparation job with schema inference, keeping unknown columns, and return the model input.

    Unknown columns are also checked when incomplete rows are dropped, so one present in few files removes most rows.
    """
    workspace = Workspace.or_scratch(spark, workspace)
    sources = Delivery.in_folder(
        spark, Market(spark, data_dir).unpack(*BUNDLES), "inferred"
    )
    run_jobs(workspace, sources, jobs=["prepare"])
    return workspace.read(MODEL_INPUT)


def job_train(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the training job and return the test set with predictions, train/test row counts and metrics."""
    workspace = Workspace.or_scratch(spark, workspace)
    workspace.write(MODEL_INPUT, Market(spark, data_dir).model_input())
    training = run_jobs(workspace, jobs=["train"]).training
    return predict(training.model, training.split.test.drop("shuttle_id")).select(
        "*",
        F.lit(training.split.train_rows).cast("bigint").alias("train_rows"),
        F.lit(training.split.test_rows).cast("bigint").alias("test_rows"),
        *_build_metric_columns(training),
    )


def job_train_configured(
    spark: SparkSession,
    data_dir: str,
    environment: str = "size_only",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run the training job on the complete offers, with an environment's parameters overriding the base ones.

    Returns each offer's train/test assignment and prediction, along with the test metrics.
    """
    offers_df = complete_offers(Market(spark, data_dir).table("offers"))
    training = run_train(
        Workspace.or_scratch(spark, workspace),
        load_parameters(environment=environment),
        offers_df,
    )
    predictions_df = predict(training.model, training.split.rows)
    return predictions_df.select(
        "offer_id", PRICE, SPLIT_COLUMN, "prediction", *_build_metric_columns(training)
    )


def job_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the reporting job and return its three saved reports in long format, with one row per cell."""
    market, workspace = Market(spark, data_dir), Workspace.or_scratch(spark, workspace)
    workspace.write(CLEAN_SHUTTLES, market.clean_shuttles())
    run = run_jobs(workspace, label_pairs=market.table("label_pairs"), jobs=["report"])
    means_df, capacity_df, matrix_df = (
        workspace.report(name).load(run.version) for name in REPORTS
    )
    long_reports = {
        GROUP_MEANS: means_df.unpivot("shuttle_type", None, "measure", "mean"),
        CAPACITY_BY_TYPE: capacity_df.unpivot(
            "shuttle_type", "passenger_capacity", "measure", "mean"
        ),
        CONFUSION_MATRIX: matrix_df.selectExpr(
            "STRING(actual)", "STRING(predicted)", "DOUBLE(pair_count)"
        ),
    }
    columns = ("row_label", "column_label", "cell_value")
    return union_tables(
        "report",
        {name: report_df.toDF(*columns) for name, report_df in long_reports.items()},
    )


def job_all(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the full pipeline on the raw files and return one row of output counts, model parameters and test metrics."""
    market, workspace = Market(spark, data_dir), Workspace.or_scratch(spark, workspace)
    run = run_jobs(workspace, market.unpack(*BUNDLES), market.table("label_pairs"))
    model, split, (_, *metrics) = (
        run.training.model,
        run.training.split,
        run.training.scores,
    )
    *row_counts, type_count, pair_count = run_concurrently(
        spark,
        *(lambda table=table: workspace.read(table).count() for table in TABLES),
        lambda: workspace.report(CAPACITY_BY_TYPE).load(run.version).count(),
        lambda: workspace.report(CONFUSION_MATRIX)
        .load(run.version)
        .agg(F.sum("pair_count"))
        .first()[0]
        or 0,
    )
    counts = (*row_counts, split.train_rows, split.test_rows, type_count, pair_count)
    return create_small_table(
        spark,
        [
            (
                run.version,
                *counts,
                model.intercept,
                list(model.coefficients.values()),
                *metrics,
            )
        ],
        f"""run_version string, company_rows bigint, shuttle_rows bigint, model_input_rows bigint,
            train_rows bigint, test_rows bigint, report_types bigint, counted_pairs bigint,
            intercept double, coefficients array<double>, {SCORE_SCHEMA}""",
    )


def job_own_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the full pipeline on the exported files, reading only the required columns and each `Charter` sheet.

    Returns each model input row with its train/test assignment, the saved model's prediction, and the mean
    capacity of its shuttle type from the saved report.
    """
    market = Market(spark, data_dir)
    workspace = Workspace.or_scratch(spark, workspace)
    sources = Delivery.in_folder(
        spark,
        market.unpack(*EXPORT_BUNDLES),
        "essential",
        shuttles={"sheet": "Charter"},
    )
    run = run_jobs(workspace, sources, market.table("label_pairs"), keep_columns=True)
    predictions_df = predict(
        run.training.model,
        run.training.split.rows.select(
            *workspace.read(MODEL_INPUT).columns, SPLIT_COLUMN
        ),
    )
    report_df = workspace.report(CAPACITY_BY_TYPE).load(run.version)
    capacity_df = report_df.selectExpr(
        "shuttle_type AS bar", "passenger_capacity AS type_capacity"
    )
    return balanced_join(
        predictions_df, capacity_df, "shuttle_type", "bar", "left"
    ).drop("bar")


def job_score(
    spark: SparkSession,
    data_dir: str,
    version: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score offers with the latest or given model version, listing the missing features of any that can't be scored."""
    market = Market(spark, data_dir)
    workspace = Workspace.or_scratch(spark, workspace)
    scored_df, unscored_df = run_score(
        workspace, market.table("offers"), market.registry(), version
    )
    return scored_df.withColumn("missing_features", F.lit("")).unionByName(
        unscored_df, allowMissingColumns=True
    )


def job_retrain_and_promote(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Retrain on all data and return the candidate and current models' metrics, flagging which ends up as latest."""
    market = Market(spark, data_dir)
    registry = Workspace.or_scratch(spark, workspace).models()
    market.registry().copy_to(registry)
    features = load_parameters().features
    comparison = retrain_and_promote(
        registry, market.condensed_model_input(), market.table("offers"), features
    )
    metric_rows = [
        ("candidate", *comparison.candidate, comparison.promoted),
        ("current", *comparison.current, not comparison.promoted),
    ]
    return create_small_table(
        spark,
        metric_rows,
        f"contender string, offer_count bigint, {SCORE_SCHEMA}, chosen boolean",
    )


def _build_metric_columns(training: TrainingResult) -> list[Column]:
    return [
        F.lit(getattr(training.scores, name)).alias(name)
        for name in ("r2_score", "mae", "max_error")
    ]
