"""A small market dataset covering edge cases. All of the data, including the corrupt files, is synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewright.market import schemas
from tests.support.workbooks import build_workbook

_TYPES = [
    "Hopper",
    "hopper",
    "Hopper ",
    "",
    "Café",
    "Café",
    "\U0001f680",
    "Ａ",
    'a "b"\n',
]
_FLAGS = ["t"] * 8 + ["f"] * 5 + ["T", "true", " t", ""]
_TEXTS = [
    "fine",
    "",
    " ",
    "NA",
    'a "q", b',
    "back\\slash\\",
    "two\r\nlines\n",
    "über" * 40_000,
]
_EDGE_CASE_RATINGS = [" 87 %", "%87", "150%", "7", "87,5%", "%", "nan", "87\uff05"]
_EDGE_CASE_PRICES = ["-$5", "0", "$7.1e+04", "7.104,00", " .5e4 ", "9000."]
_BAD_PRICES = [
    "$",
    "",
    "(5)",
    "on request",
    "12d",
    "0x1p3",
    "Infinity",
    "NaN",
    " nan",
    "1_000",
    "5\n",
    "٣",
]
_START = datetime(2025, 1, 1, tzinfo=UTC)


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build all market tables with skewed keys, negative IDs, duplicates, conflicts, nulls, NaN and unusual formats."""
    rng = random.Random(7)

    def add_noise(rows: list[list], start_col: int = 0) -> list[list]:
        rows = [
            row[:start_col]
            + [None if rng.random() < 0.02 else value for value in row[start_col:]]
            for row in rows
        ]
        rows += rng.choices(rows, k=len(rows) // 15)
        rng.shuffle(rows)
        return rows

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def sample_skewed_key(limit: int) -> int:
        return 1 if rng.random() < 0.33 else rng.randint(-limit - 2, limit + 2)

    def sample_timestamp() -> datetime:
        return _START + timedelta(
            days=rng.randrange(100), microseconds=rng.choice([0, -1, 43_200_000_001])
        )

    def build_company(company_id: int) -> list:
        rating = f"{rng.randint(40, 100)}%"
        return [
            company_id,
            f"Line {rng.random()}",
            rating,
            "Dock, North",
            rng.randint(0, 9),
            rng.choice(_FLAGS),
        ]

    def build_shuttle(shuttle_id: int) -> list:
        specs = [rng.randint(1, 6), rng.randint(2, 12), rng.randint(1, 5)]
        price = (
            900 * specs[0] + 40 * specs[1] ** 2 + 250 * specs[2] + rng.gauss(2000, 900)
        )
        price_text = f"${price:,.2f}"
        shuttle_type = (
            rng.choice(_TYPES)
            if rng.random() < 0.3
            else rng.choice(["Hopper", "Barge"])
        )
        return [
            shuttle_id,
            sample_skewed_key(15),
            shuttle_type,
            "Ring",
            "ion",
            *specs,
            rng.choice(_FLAGS),
            rng.choice(_FLAGS),
            price_text,
        ]

    def build_review(index: int) -> list:
        scores = [
            maybe_replace(rng.randint(40, 200) / 2, math.nan),
            maybe_replace(5.0, math.nan, math.inf, 0.0, -0.0),
        ]
        return [
            2**60 + index,
            sample_skewed_key(120),
            *scores,
            sample_timestamp(),
            maybe_replace("calm", *_TEXTS),
        ]

    def build_offer(index: int) -> list:
        specs = [rng.randint(1, 6), rng.randint(2, 12), rng.randint(1, 5)]
        flags = [rng.random() < 0.5 for _ in range(3)]
        ratings = [
            maybe_replace(rng.random(), math.nan, math.inf),
            maybe_replace(rng.uniform(20, 100), -math.inf),
        ]
        if index % 3 == 0:
            specs = [2, 4, 2]
            flags = [True] * 3
            ratings = [0.5, 80.0]
        price = maybe_replace(
            round(900 * specs[0] + 40 * specs[1] ** 2 + rng.gauss(2750, 900), -2),
            math.nan,
            math.inf,
            0.0,
        )
        return [
            2**60 - index,
            sample_timestamp(),
            sample_skewed_key(15),
            rng.choice(_TYPES),
            *specs,
            *flags,
            *ratings,
            price,
        ]

    companies = add_noise(
        [
            build_company(company_id)
            for company_id in [*range(-15, 16), 3, 4, None]
            if company_id != 1
        ]
    )
    shuttles = add_noise(
        [build_shuttle(shuttle_id) for shuttle_id in [*range(-120, 121), 1, 5, 5, None]]
    )
    companies += [
        [company_id, "Odd Lines", rating, "Ring", 1, "t"]
        for company_id, rating in enumerate(_EDGE_CASE_RATINGS, 9)
    ]
    shuttles += [
        [*build_shuttle(shuttle_id)[:-1], price]
        for shuttle_id, price in enumerate(_EDGE_CASE_PRICES + _BAD_PRICES, 104)
    ]
    companies.append([1, "Hot Lines", "91%", "Ring", 80, "t"])
    shuttles.append([1, 1, "Hopper", "Ring", "ion", 2, 5, 2, "t", "f", "$5,103.50"])
    shuttles.append([900, 1, "Glider", "Ring", "ion", 1, None, 1, "t", "f", "$900"])
    reviews = add_noise([build_review(index) for index in range(1500)])
    updates = [
        [
            update_id,
            sample_timestamp(),
            rng.random() < 0.2,
            *build_shuttle(sample_skewed_key(140)),
        ]
        for update_id in range(250)
    ]
    pairs = [
        [
            sample_skewed_key(15),
            sample_timestamp(),
            rng.choice([0, 1, 1, 2, 10]),
            rng.choice([0, 1, -1]),
        ]
        for _ in range(150)
    ]
    raw_reviews = [
        [*row[:4], row[4] and f"{row[4]:%Y-%m-%d %H:%M:%S}", row[5]] for row in reviews
    ]
    return {
        "companies": _table(companies, schemas.RAW_COMPANIES),
        "shuttles": _table(shuttles, schemas.RAW_SHUTTLES),
        "reviews": _table(reviews, schemas.REVIEWS),
        "shuttle_updates": _table(add_noise(updates, 1), schemas.SHUTTLE_UPDATES),
        "offers": _table(
            add_noise([build_offer(index) for index in range(600)], 1), schemas.OFFERS
        ),
        "label_pairs": _table(
            [*add_noise(pairs), [1, _START, 7, 7], [1, _START, None, 8]],
            schemas.LABEL_PAIRS,
        ),
        "saved_models": _build_registry(rng),
        "company_files": _build_bundle(
            companies, schemas.RAW_COMPANIES.names, "file_text"
        ),
        "review_files": _build_bundle(
            raw_reviews, schemas.RAW_REVIEWS.names, "file_text"
        ),
        "shuttle_files": _build_bundle(
            shuttles, schemas.RAW_SHUTTLES.names, "file_bytes"
        ),
    }


def write_market(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows: list[list], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def _build_registry(rng: random.Random) -> pa.Table:
    """Build five model versions: one has few features, one is saved out of order, and the newest is uncommitted."""
    versions = [
        ("02-01", 31, True, 8),
        ("01-10", 9, True, 3),
        ("04-01", 90, False, 8),
        ("03-01", 59, True, 7),
    ]
    rows = [
        {
            "model_version": f"2025-{month_day}T00.00.00.000Z",
            "saved_at": _START + timedelta(days=day_offset),
            "finished": finished,
            "intercept": rng.uniform(-500, 500),
            **{
                f"coef_{feature}": (
                    rng.uniform(0, 600 if index < 7 else 20)
                    if index < num_features
                    else None
                )
                for index, feature in enumerate(schemas.FEATURES)
            },
        }
        for month_day, day_offset, finished, num_features in [
            *versions,
            ("01-20", 40, True, 8),
        ]
    ]
    return pa.Table.from_pylist(rows)


def _build_bundle(rows: list[list], header: list[str], content_column: str) -> pa.Table:
    invalid_id_rows = [
        ["about 7", *rows[0][1:]],
        [7.5, *rows[0][1:]],
        ["1e30", *rows[0][1:]],
    ]
    castable_id_rows = [["3.0", *rows[0][1:]], [" +3e1 ", *rows[0][1:]]]
    sheets = {
        "plain": [
            header,
            *rows[0::3],
            [],
            rows[0][:2],
            [*rows[0], None, "surplus"],
            *invalid_id_rows,
            *castable_id_rows,
        ],
        "_turned 100%+é": [row[::-1] for row in [header, *rows[1::3]]],
        "../up: one": [[*header, "note"], *([*row, "true"] for row in rows[2::3])],
        ".lacking": [row[1:-1] for row in [header, *rows[:5]]],
        "header only.gz": [header],
    }
    if content_column == "file_bytes":
        files = {
            name: build_workbook(sheet, [["draft"]], inline=len(name) % 2 == 0)
            for name, sheet in sheets.items()
        }
        files |= {"empty": b"", "cut off": files["plain"][:-40]}
    else:
        files = {
            name: _format_csv(sheet, windows=index == 1)
            for index, (name, sheet) in enumerate(sheets.items())
        }
        files |= {"empty": "", "blank": "\ufeff\r\n\n"}
    arrival_times = [_START + timedelta(days=index) for index in range(len(files))]
    return pa.table(
        {
            "file_name": list(files),
            "arrived_at": arrival_times,
            content_column: list(files.values()),
        }
    )


def _format_csv(rows: list[list], windows: bool) -> str:
    buffer = io.StringIO(newline="")
    options = (
        {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}
        if windows
        else {"lineterminator": "\n"}
    )
    csv.writer(buffer, **options).writerows(rows)
    return (
        "\ufeff" + buffer.getvalue().removesuffix("\r\n")
        if windows
        else buffer.getvalue()
    )
