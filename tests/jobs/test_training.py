"""Tests for parameter loading, training on user-supplied tables, model promotion and scoring."""

import pytest

from farewright.errors import NotStoredError
from farewright.jobs.promote import retrain_and_promote
from farewright.jobs.score import run_score
from farewright.jobs.train import run_train
from farewright.market.offers import complete_offers
from farewright.market.schemas import FEATURES
from farewright.models.linear import LinearModel
from farewright.parameters import Parameters, load_parameters
from farewright.plans.inputs import Market

SIZE_FEATURES = ["engines", "passenger_capacity", "crew"]


@pytest.fixture
def three_collinear_rows(table):
    schema = "engines bigint, crew bigint, passenger_capacity bigint, price bigint"
    return table(schema, [(1, 4, 5, 120), (2, 5, 6, 290), (3, 6, 7, 30)])


def test_default_parameters():
    assert load_parameters() == Parameters(0.2, 3, list(FEATURES))
    assert load_parameters(environment="size_only") == Parameters(0.2, 3, SIZE_FEATURES)


def test_later_config_layers_override_individual_parameters(tmp_path):
    for name in ("base", "local"):
        (tmp_path / name).mkdir()
    (tmp_path / "base/parameters.json").write_text(
        '{"model_options": {"test_size": 5, "features": ["crew"]}}'
    )
    (tmp_path / "local/parameters_mine.toml").write_text(
        'model_options.features = ["engines"]'
    )
    assert load_parameters(tmp_path) == Parameters(5, 3, ["engines"])
    assert load_parameters(tmp_path, overrides={"random_state": 9}).random_state == 9
    with pytest.raises(FileNotFoundError, match="staging"):
        load_parameters(tmp_path, "staging")
    with pytest.raises(TypeError, match="test_share"):
        load_parameters(overrides={"test_share": 0.5})


def test_loads_parameters_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "base").mkdir()
    (tmp_path / "base/parameters.yml").write_text("model_options:\n  test_size: 0.5\n")
    assert load_parameters(tmp_path).test_size == 0.5


def test_training_splits_and_fits_three_collinear_rows(workspace, three_collinear_rows):
    result = run_train(
        workspace, load_parameters(environment="size_only"), three_collinear_rows
    )
    assert (result.split.train.count(), result.scores.rows) == (2, 1)
    assert (
        str(result.scores.r2_score) == "nan"
        and result.scores.mae == result.scores.max_error
    )
    saved_model = workspace.models().load()
    assert saved_model.features == SIZE_FEATURES
    assert list(saved_model.coefficients.values()) == pytest.approx(
        [saved_model.coefficients["crew"]] * 3
    )


@pytest.mark.parametrize("absent", ["price", "crew"])
def test_training_raises_on_missing_column(workspace, three_collinear_rows, absent):
    with pytest.raises(KeyError, match=absent):
        run_train(
            workspace,
            load_parameters(environment="size_only"),
            three_collinear_rows.drop(absent),
        )


def test_only_a_better_model_is_promoted(spark, workspace, awkward_dir, table):
    offers_df = Market(spark, awkward_dir).table("offers")
    models = workspace.models()
    train_df = table("engines bigint, price double", [(0, 4096.0), (2, 6144.0)])
    baseline = models.save(LinearModel(0.0, {}), "2999-01-01T00.00.00.000Z")
    assert retrain_and_promote(models, train_df, offers_df, ["engines"]).promoted
    assert (models.load(), models.load(baseline)) == (
        LinearModel(4096.0, {"engines": 1024.0}),
        LinearModel(0.0, {}),
    )
    for tied_or_worse_df in (train_df, train_df.limit(1)):
        assert not retrain_and_promote(
            models, tied_or_worse_df, offers_df, ["engines"]
        ).promoted
    assert len(models.versions()) == 2


def test_scoring_uses_requested_version_and_raises_on_missing_model_or_feature(
    spark, workspace, awkward_dir
):
    market = Market(spark, awkward_dir)
    version = "2025-01-10T00.00.00.000Z"
    offers_df = complete_offers(market.table("offers")).select(
        "offer_id", *SIZE_FEATURES
    )
    priced_df, unpriced_df = run_score(workspace, offers_df, market.registry(), version)
    assert (
        priced_df.count(),
        priced_df.first().model_version,
        unpriced_df.count(),
    ) == (offers_df.count(), version, 0)
    with pytest.raises(KeyError, match="company_rating"):
        run_score(workspace, offers_df, market.registry())
    with pytest.raises(NotStoredError):
        run_score(workspace, offers_df, market.registry(), "2025-04-01T00.00.00.000Z")
    with pytest.raises(NotStoredError):
        run_score(workspace, offers_df)
