"""Tests for loading user-supplied files: paths, schemas, options, malformed IDs and fully rejected inputs."""

import gzip

import pytest

from farewright.cli import main
from farewright.errors import BadInputError
from farewright.jobs.delivery import Delivery
from farewright.jobs.prepare import MODEL_INPUT, run_prepare
from farewright.jobs.report import CAPACITY_BY_TYPE
from farewright.market.schemas import ESSENTIAL_SHUTTLES
from tests.support.compare import assert_same_rows
from tests.support.workbooks import build_workbook


def test_pipeline_runs_with_only_essential_columns(workspace, tmp_path):
    companies = "id;company_rating;iata_approved;région\n" + "".join(
        f"{n};{80 + n}%;t;Île\n" for n in range(4)
    )
    reviews = "shuttle_id,review_scores_rating\n" + "".join(
        f"{n},{60 + n}\n" for n in range(20)
    )
    shuttles = [
        [n, n % 4, "Hopper", n % 5, n % 7, n % 3, "t", "f", f"${500 * (n % 5)}"]
        for n in range(20)
    ]
    (tmp_path / "owners.txt").write_bytes(companies.encode("latin-1"))
    (tmp_path / "reviews.csv.gz").write_bytes(gzip.compress(reviews.encode()))
    (tmp_path / "fleet.xlsx").write_bytes(
        build_workbook([["cover"]], [ESSENTIAL_SHUTTLES.names, *shuttles])
    )
    input_options = {
        "companies.path": tmp_path / "owners.txt",
        "companies.schema": "id bigint, company_rating string, iata_approved string, `région` string",
        "companies.separator": ";",
        "companies.encoding": "latin-1",
        "shuttles.path": tmp_path / "fleet.xlsx",
        "shuttles.sheet": "Tab 1",
    }
    cli_args = [f"--input={name}={value}" for name, value in input_options.items()]
    main(
        [
            "run",
            "--workspace",
            workspace.root,
            "--raw",
            str(tmp_path),
            "--columns",
            "essential",
            *cli_args,
        ]
    )
    assert_same_rows(
        workspace.read(MODEL_INPUT).select("shuttle_id", "région"),
        [(n, "Île") for n in range(20)],
    )
    assert workspace.models().load().coefficients["engines"] == pytest.approx(500)
    assert_same_rows(workspace.report(CAPACITY_BY_TYPE).load(), [("Hopper", 2.85, 1)])


@pytest.mark.parametrize(
    ("junk", "kind"), [("", "bigint"), ("4,unknown,70\n", "string")]
)
def test_malformed_id_does_not_affect_other_rows(spark, workspace, raw_dir, junk, kind):
    reviews = (
        "review_id,shuttle_id,review_scores_rating\n1,7,70\n2,7.0,70.5\n3,007,70\n"
    )
    (raw_dir / "reviews.csv").write_text(reviews + junk)
    run_prepare(workspace, Delivery.in_folder(spark, str(raw_dir), "inferred"))
    df = workspace.read(MODEL_INPUT).select(
        "review_id", "shuttle_id", "review_scores_rating", "price"
    )
    assert [dtype for _, dtype in df.dtypes] == ["bigint", kind, "double", "double"]
    shuttle_id = 7 if kind == "bigint" else "7"
    assert_same_rows(
        df,
        [
            (1, shuttle_id, 70.0, 2000.0),
            (2, shuttle_id, 70.5, 2000.0),
            (3, shuttle_id, 70.0, 2000.0),
        ],
    )


def test_fully_rejected_input_preserves_existing_tables(spark, workspace, raw_dir):
    sources = Delivery.in_folder(spark, str(raw_dir))
    run_prepare(workspace, sources)
    (raw_dir / "companies.csv").write_text("id,company_rating,iata_approved\n1,90%,t\n")
    with pytest.raises(KeyError, match="companies.*company_name,home_port,fleet_size"):
        run_prepare(workspace, sources)
    assert workspace.read(MODEL_INPUT).count() == 20


def test_fully_rejected_user_input_fails_on_first_run(spark, workspace, raw_dir):
    with pytest.raises(BadInputError, match="Nothing of shuttles"):
        run_prepare(
            workspace,
            Delivery.in_folder(
                spark, str(raw_dir), shuttles={"sheet": "No such sheet"}
            ),
        )
