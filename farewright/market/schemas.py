"""Schemas of the market tables, and the price model's feature and label columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# All features available to the price model, in the order they appear in results.
FEATURES = (
    "engines",
    "passenger_capacity",
    "crew",
    "d_check_complete",
    "moon_clearance_complete",
    "iata_approved",
    "company_rating",
    "review_scores_rating",
)
PRICE = "price"
MODEL_COLUMNS = (*FEATURES, PRICE)

_WHOLE = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_reviews_schema(reviewed_at: DataType) -> StructType:
    return _build_schema(
        review_id=_WHOLE,
        shuttle_id=_WHOLE,
        review_scores_rating=_NUMBER,
        comfort_score=_NUMBER,
        reviewed_at=reviewed_at,
        review_text=_TEXT,
    )


RAW_COMPANIES = _build_schema(
    id=_WHOLE,
    company_name=_TEXT,
    company_rating=_TEXT,
    home_port=_TEXT,
    fleet_size=_WHOLE,
    iata_approved=_TEXT,
)
RAW_SHUTTLES = _build_schema(
    id=_WHOLE,
    company_id=_WHOLE,
    shuttle_type=_TEXT,
    home_port=_TEXT,
    engine_type=_TEXT,
    engines=_WHOLE,
    passenger_capacity=_WHOLE,
    crew=_WHOLE,
    d_check_complete=_TEXT,
    moon_clearance_complete=_TEXT,
    price=_TEXT,
)
RAW_REVIEWS = _build_reviews_schema(reviewed_at=_TEXT)
# The subset of raw columns used for data preparation, training and reporting.
ESSENTIAL_COMPANIES = _build_schema(
    id=_WHOLE, company_rating=_TEXT, iata_approved=_TEXT
)
ESSENTIAL_SHUTTLES = StructType(
    [field for field in RAW_SHUTTLES if field.name not in ("home_port", "engine_type")]
)
ESSENTIAL_REVIEWS = _build_schema(shuttle_id=_WHOLE, review_scores_rating=_NUMBER)

REVIEWS = _build_reviews_schema(reviewed_at=_TIME)
SHUTTLE_UPDATES = StructType(
    [*_build_schema(update_id=_WHOLE, updated_at=_TIME, withdrawn=_FLAG), *RAW_SHUTTLES]
)
OFFERS = _build_schema(
    offer_id=_WHOLE,
    offered_at=_TIME,
    company_id=_WHOLE,
    shuttle_type=_TEXT,
    engines=_WHOLE,
    passenger_capacity=_WHOLE,
    crew=_WHOLE,
    d_check_complete=_FLAG,
    moon_clearance_complete=_FLAG,
    iata_approved=_FLAG,
    company_rating=_NUMBER,
    review_scores_rating=_NUMBER,
    price=_NUMBER,
)
LABEL_PAIRS = _build_schema(
    company_id=_WHOLE, labelled_at=_TIME, actual=_WHOLE, predicted=_WHOLE
)
