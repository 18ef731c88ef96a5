"""Fixture for a small, clean raw dataset with one file for each of the three inputs."""

import pytest

from farewright.market import schemas
from tests.support.workbooks import build_workbook


@pytest.fixture
def raw_dir(tmp_path):
    """Write raw files for 20 shuttles, each with one review and a price of 1,000 plus 500 per engine."""
    folder = tmp_path / "raw"
    folder.mkdir()
    companies = [f"{n},Line {n},{80 + n}%,Ring,5,t" for n in range(4)]
    reviews = [
        f"{n},{n},{60 + n * n % 17},5,2025-01-01 00:00:00,fine" for n in range(20)
    ]
    shuttles = [
        [
            n,
            n % 4,
            f"Type {n % 2}",
            "Dock",
            "ion",
            n % 5,
            n % 7,
            n % 3,
            "t",
            "f",
            f"${1000 + 500 * (n % 5):,}",
        ]
        for n in range(20)
    ]
    (folder / "companies.csv").write_text(
        "\n".join([",".join(schemas.RAW_COMPANIES.names), *companies])
    )
    (folder / "reviews.csv").write_text(
        "\n".join([",".join(schemas.RAW_REVIEWS.names), *reviews])
    )
    (folder / "shuttles.xlsx").write_bytes(
        build_workbook([schemas.RAW_SHUTTLES.names, *shuttles])
    )
    return folder
