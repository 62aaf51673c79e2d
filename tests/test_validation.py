import pytest
from candlemill.operators.validation import (
    ValidationResult,
    BatchRejected,
    validate_batch,
    require_valid,
)
from candlemill.schemas import STAGED_BARS
from tests.builders import day, make_delivery, make_feed_df

VALID_ROW = make_delivery("A", day(1), 5)
NULL_DATE_ROW = make_delivery("A", day(2), 5, date=None)
ZERO_PRICE_ROW = make_delivery("B", day(3), -0.0)


def test_every_violation_is_counted(spark):
    result = validate_batch(
        make_feed_df(
            spark, [VALID_ROW, VALID_ROW, NULL_DATE_ROW, NULL_DATE_ROW, ZERO_PRICE_ROW]
        )
    )
    assert result == ValidationResult(
        row_count=5,
        ticker_count=2,
        null_dates=2,
        duplicate_rows=2,
        invalid_closes=1,
        verdict="null_date",
    )


@pytest.mark.parametrize(
    "rows, verdict",
    [
        ([VALID_ROW, VALID_ROW, ZERO_PRICE_ROW, NULL_DATE_ROW], "null_date"),
        ([VALID_ROW, VALID_ROW, ZERO_PRICE_ROW], "duplicate_key"),
        ([VALID_ROW, ZERO_PRICE_ROW], "invalid_close"),
    ],
)
def test_require_valid_raises_with_first_failed_check(spark, rows, verdict):
    with pytest.raises(BatchRejected, match=verdict):
        require_valid(make_feed_df(spark, rows))


@pytest.mark.parametrize("rows", [[], [{**VALID_ROW, "close": None, "open": -1.0}]])
def test_require_valid_accepts_empty_batch_null_close_and_negative_open(spark, rows):
    assert require_valid(make_feed_df(spark, rows)).row_count == len(rows)
