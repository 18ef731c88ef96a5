"""Parse the flag, percentage and currency strings in raw companies and shuttles into typed columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions import text
from farewright.operators.columns import require_columns


@dataclass(frozen=True)
class CleaningRules:
    """The string columns of a table to parse as flags, percentages and currency amounts."""

    table: str
    flags: tuple[str, ...] = ()
    percentages: tuple[str, ...] = ()
    money: tuple[str, ...] = ()

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Parse the configured columns, preserving all rows and other columns. Unparseable numbers become null."""
        parsers = {
            **dict.fromkeys(self.flags, text.parse_flag),
            **dict.fromkeys(self.percentages, text.parse_percent),
            **dict.fromkeys(self.money, text.parse_money),
        }
        require_columns(raw_df, parsers, self.table)
        return raw_df.withColumns(
            {name: parse(F.col(name)) for name, parse in parsers.items()}
        )

    def unreadable_numbers(self, raw_df: DataFrame) -> DataFrame:
        """Return `table_name`, `column_name`, the row's `id` and `raw_text` for each number that fails to parse."""
        symbols = {
            **dict.fromkeys(self.percentages, text.PERCENT_SYMBOLS),
            **dict.fromkeys(self.money, text.MONEY_SYMBOLS),
        }
        require_columns(raw_df, ["id", *symbols], self.table)
        unparseable_cols = (
            F.when(
                text.is_unparseable(F.col(name), symbols[name]),
                F.col(name).cast("string"),
            ).alias(name)
            for name in symbols
        )
        unpivoted = raw_df.select("id", *unparseable_cols).unpivot(
            "id", list(symbols), "column_name", "raw_text"
        )
        return unpivoted.filter("raw_text IS NOT NULL").select(
            F.lit(self.table).alias("table_name"), "column_name", "id", "raw_text"
        )

    def flag_spellings(self, raw_df: DataFrame) -> DataFrame:
        """Return the row count and `parsed` value of each distinct `raw_text` in each flag column."""
        require_columns(raw_df, self.flags, self.table)
        unpivoted = raw_df.unpivot([], list(self.flags), "column_name", "raw_text")
        return unpivoted.groupBy("column_name", "raw_text").agg(
            text.parse_flag(F.col("raw_text")).alias("parsed"),
            F.count("*").alias("row_count"),
        )


COMPANY_RULES = CleaningRules(
    "companies", flags=("iata_approved",), percentages=("company_rating",)
)
SHUTTLE_RULES = CleaningRules(
    "shuttles", flags=("d_check_complete", "moon_clearance_complete"), money=("price",)
)
