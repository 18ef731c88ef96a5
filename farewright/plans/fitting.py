"""Price model training, diagnostics and validation.

Artifacts are saved to `workspace`. Without one, they go to scratch storage for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions import metrics
from farewright.functions.calendar import utc_month
from farewright.jobs.report import CONFUSION_MATRIX
from farewright.jobs.workspace import Workspace
from farewright.market.model_input import build_model_input, condensed_model_input
from farewright.market.offers import complete_offers, predicted_offers
from farewright.market.schemas import FEATURES, MODEL_COLUMNS, PRICE
from farewright.models import grouped, newton, penalised, validation
from farewright.models.forest import ForestStore, fit_forest
from farewright.models.least_squares import (
    r2_from_moments,
    fit_linear,
    least_squares,
    mean_squared_error,
    select_forward,
)
from farewright.models.losses import Huber, Logistic, Pinball
from farewright.models.moments import measure
from farewright.models.standard_errors import fit_with_standard_errors
from farewright.operators.columns import select_columns
from farewright.operators.condense import WEIGHT, normalise_weights, select_with_weights
from farewright.operators.confusion import confusion_matrix
from farewright.operators.ranking import find_keys_at_ranks
from farewright.parameters import load_parameters
from farewright.plans.inputs import Market
from farewright.session import cached, run_concurrently
from farewright.sources.scratch import materialize
from farewright.sources.tables import create_small_table

_COEFFICIENT_SCHEMA = "term string, coefficient double"
_COMPANY_FEATURES = ("iata_approved", "company_rating")
_MIN_SHUTTLES_PER_TYPE = 30
_FOLDS = 5
_RIDGE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)
_LASSO_PENALTIES = (10.0, 100.0, 300.0, 1000.0)
_HUBER_THRESHOLD = 1000.0
_CORRIDOR_QUANTILES = (0.1, 0.5, 0.9)


def linear_fit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit a least-squares price model on the full model input, save a new version and return its coefficients."""
    model_store = Workspace.or_scratch(spark, workspace).models()
    version = model_store.save(
        fit_linear(Market(spark, data_dir).condensed_model_input(), FEATURES, PRICE)
    )
    return create_small_table(
        spark, model_store.load(version).terms(), _COEFFICIENT_SCHEMA
    )


def shuttle_weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model with equal weight per shuttle, regardless of its review count."""
    with cached(
        select_with_weights(
            Market(spark, data_dir).condensed_model_input(),
            ["shuttle_id", *MODEL_COLUMNS],
        )
    ) as train_df:
        moments = measure(normalise_weights(train_df, "shuttle_id"), MODEL_COLUMNS)
    terms = [
        (*term, round(moments.weight))
        for term in least_squares(moments, FEATURES, PRICE).terms()
    ]
    return create_small_table(
        spark, terms, f"{_COEFFICIENT_SCHEMA}, shuttle_count bigint"
    )


def linear_fit_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model with an indicator per shuttle type. The type effects sum to zero."""
    train_df = Market(spark, data_dir).condensed_model_input()
    fit = grouped.fit_group_indicators(train_df, "shuttle_type", FEATURES, PRICE)
    type_effects = fit.groups.selectExpr("'shuttle_type=' || shuttle_type", "effect")
    return create_small_table(spark, fit.shared.terms(), _COEFFICIENT_SCHEMA).union(
        type_effects
    )


def company_effects_fit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit and save a fixed-effects model with one intercept per company, and return each company's
    predicted price at the overall feature means."""
    features = [name for name in FEATURES if name not in _COMPANY_FEATURES]
    train_df = Market(spark, data_dir).condensed_model_input()
    fit = grouped.fit_group_intercepts(train_df, "company_id", features, PRICE)
    model_store = Workspace.or_scratch(spark, workspace).models("company_effects")
    model_store.save(fit.shared, effects=fit.groups.select("company_id", "effect"))
    mean_feature_contribution = float(
        fit.overall.mean(features) @ list(fit.shared.coefficients.values())
    )
    return fit.groups.select(
        "company_id",
        F.col(WEIGHT).alias("row_count"),
        F.col(PRICE).alias("mean_price"),
        (F.col("effect") + mean_feature_contribution).alias("adjusted_price"),
    )


def fit_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model per shuttle type with at least 30 shuttles, and return its coefficients and training MAE."""
    tables = Market(spark, data_dir).cleaned()
    with cached(
        select_with_weights(
            condensed_model_input(*tables),
            ["shuttle_type", "shuttle_id", *MODEL_COLUMNS],
        )
    ) as train_df:
        shuttle_counts = train_df.groupBy(F.col("shuttle_type").alias("group")).agg(
            F.count_distinct("shuttle_id").alias("shuttles")
        )
        eligible_types = shuttle_counts.filter(
            F.col("shuttles") >= _MIN_SHUTTLES_PER_TYPE
        )
        models = materialize(
            grouped.fit_per_group(train_df, "shuttle_type", FEATURES, PRICE).join(
                eligible_types, "group", "semi"
            )
        )
    predictions = grouped.predict_per_group(
        models, build_model_input(*tables), "shuttle_type", FEATURES
    )
    errors = predictions.groupBy("shuttle_type").agg(
        F.count("*").alias("row_count"), metrics.mae(PRICE, "prediction").alias("mae")
    )
    return (
        grouped.group_terms(models, FEATURES)
        .withColumnRenamed("group", "shuttle_type")
        .join(errors, "shuttle_type")
    )


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coefficient with its classical and shuttle-clustered standard errors."""
    estimates = fit_with_standard_errors(
        Market(spark, data_dir).condensed_model_input(), FEATURES, PRICE, "shuttle_id"
    )
    return create_small_table(
        spark,
        estimates,
        f"{_COEFFICIENT_SCHEMA}, std_error double, clustered_std_error double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R squared with and without each feature, and from regressing that feature on the others."""
    moments = Market(spark, data_dir).training_moments()
    rows = []
    for feature in FEATURES:
        other_features = [name for name in FEATURES if name != feature]
        r2_full, r2_without = (
            r2_from_moments(moments, subset, PRICE)
            for subset in (FEATURES, other_features)
        )
        rows.append(
            (
                feature,
                r2_full,
                r2_full and min(r2_full, r2_without),
                r2_from_moments(moments, other_features, feature),
            )
        )
    return create_small_table(
        spark,
        rows,
        "feature string, r2_full double, r2_without double, r2_from_others double",
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by forward selection and return the R squared at each step."""
    selections = select_forward(
        Market(spark, data_dir).training_moments(), FEATURES, PRICE
    )
    steps = [(step, *selection) for step, selection in enumerate(selections, 1)]
    return create_small_table(spark, steps, "step int, feature string, r2_score double")


def ridge_search(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Grid search ridge penalties and return their RMSEs. Save the model with the lowest RMSE on complete offers."""
    market = Market(spark, data_dir)
    train_moments, offer_moments = run_concurrently(
        spark,
        market.training_moments,
        lambda: measure(complete_offers(market.table("offers")), MODEL_COLUMNS),
    )
    models = {
        penalty: penalised.ridge(train_moments, FEATURES, PRICE, penalty)
        for penalty in _RIDGE_PENALTIES
    }
    errors = {
        penalty: [
            mean_squared_error(model, moments, PRICE) ** 0.5
            for moments in (train_moments, offer_moments)
        ]
        for penalty, model in models.items()
    }
    best_penalty = min(errors, key=lambda penalty: (errors[penalty][1], -penalty))
    Workspace.or_scratch(spark, workspace).models().save(
        models[best_penalty], notes={"ridge_penalty": best_penalty}
    )
    grid = [(penalty, *errors[penalty], penalty == best_penalty) for penalty in errors]
    return create_small_table(
        spark,
        grid,
        "penalty double, train_rmse double, offer_rmse double, is_best boolean",
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularisation path to show which coefficients shrink to zero first."""
    moments = Market(spark, data_dir).training_moments()
    path = [
        (penalty, *term)
        for penalty in _LASSO_PENALTIES
        for term in penalised.lasso(moments, FEATURES, PRICE, penalty).terms()
    ]
    return create_small_table(spark, path, f"penalty double, {_COEFFICIENT_SCHEMA}")


def robust_fit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit a Huber regression, robust to mistyped, zero and negative prices, and save it as a new version."""
    train_df = Market(spark, data_dir).model_input()
    ((model, mean_loss),) = newton.minimise(
        train_df, FEATURES, PRICE, [Huber(_HUBER_THRESHOLD)]
    )
    Workspace.or_scratch(spark, workspace).models().save(
        model, notes={"huber_threshold": _HUBER_THRESHOLD}
    )
    return create_small_table(
        spark,
        [(*term, mean_loss) for term in model.terms()],
        f"{_COEFFICIENT_SCHEMA}, mean_loss double",
    )


def quantile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear quantile regressions for the 10th, 50th and 90th price percentiles."""
    train_df = Market(spark, data_dir).model_input()
    fits = newton.minimise(
        train_df,
        FEATURES,
        PRICE,
        [Pinball(quantile) for quantile in _CORRIDOR_QUANTILES],
    )
    quantile_terms = [
        (quantile, *term, fit.mean_loss)
        for quantile, fit in zip(_CORRIDOR_QUANTILES, fits)
        for term in fit.model.terms()
    ]
    return create_small_table(
        spark,
        quantile_terms,
        f"quantile double, {_COEFFICIENT_SCHEMA}, mean_loss double",
    )


def premium_classifier(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit a logistic regression to predict whether each complete offer is priced above the median training price.

    Return the actual and predicted labels. The model and its confusion matrix are saved under the same version.
    """
    market = Market(spark, data_dir)
    with cached(select_columns(market.model_input(), MODEL_COLUMNS)) as train_df:
        _, median_keys = find_keys_at_ranks(train_df, [PRICE], lambda n: [(n + 1) // 2])
        median = median_keys[0][0] if median_keys else None
        is_premium = (F.col(PRICE) > median).cast("bigint")
        (fit,) = newton.minimise(
            train_df.withColumn("premium", is_premium),
            FEATURES,
            "premium",
            [Logistic()],
        )
    probability = Logistic.probability(F.col("prediction"))
    predictions = predicted_offers(market.table("offers"), fit.model).select(
        "offer_id",
        is_premium.alias("actual"),
        probability.alias("probability"),
        (probability > 0.5).cast("bigint").alias("predicted"),
    )
    workspace = Workspace.or_scratch(spark, workspace)
    version = workspace.models("premium").save(
        fit.model, notes={"link": "logit", "price_above": median}
    )
    workspace.report(CONFUSION_MATRIX).save(confusion_matrix(predictions), version)
    return predictions


def tree_price_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score complete offers with a random forest and a linear model trained on the same rows. Save the forest."""
    market = Market(spark, data_dir)
    forest_store = ForestStore(
        spark, Workspace.or_scratch(spark, workspace).model_path("forest")
    )
    with cached(select_columns(market.model_input(), MODEL_COLUMNS)) as train_df:
        linear_model = fit_linear(train_df, FEATURES, PRICE)
        version = forest_store.save(
            fit_forest(train_df, FEATURES, PRICE, load_parameters().random_state)
        )
    predictions = forest_store.load(version).transform(
        complete_offers(market.table("offers"))
    )
    return predictions.select(
        "offer_id",
        PRICE,
        "tree_prediction",
        linear_model.formula().alias("linear_prediction"),
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the price model, grouped by shuttle to prevent train/test leakage."""
    df = (
        Market(spark, data_dir)
        .model_input()
        .withColumn("fold", F.pmod("shuttle_id", F.lit(_FOLDS)).cast("int"))
    )
    return validation.cross_validate(df, "fold", FEATURES, PRICE)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, evaluating each month with a price model fitted on all earlier offers."""
    offers = Market(spark, data_dir).table("offers").filter("offered_at IS NOT NULL")
    offers_with_month = complete_offers(
        offers, utc_month("offered_at").alias("offer_month")
    )
    return validation.backtest(offers_with_month, "offer_month", FEATURES, PRICE)
