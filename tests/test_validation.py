import pytest

from tests.helpers import make_df, make_message
from threadtrace.plans.validation import ValidationError, assert_valid
from threadtrace.queries.evidence import validate_messages


def table(spark, *extra_rows):
    return make_df(spark, "stored_messages", [make_message(1), *extra_rows])


@pytest.mark.parametrize(
    ("faults", "error"),
    [
        ([make_message(2, sender=None)], "sender_email contains null values"),
        ([make_message(2, message_sequence=0)], "message_sequence must be >= 1"),
        (
            [
                make_message(2, message_sequence=-1),
                make_message(3, sender=None, export_id=2),
            ],
            "sender_email contains null values",
        ),
    ],
)
def test_validation_raises_on_first_failed_check(spark, faults, error):
    with pytest.raises(ValidationError, match=f"^{error}$"):
        assert_valid(table(spark, *faults))


def test_missing_columns_are_reported_first_in_sorted_order(spark):
    invalid_df = table(spark, make_message(2, message_sequence=0)).drop(
        "sender_email", "message_text"
    )
    with pytest.raises(ValueError) as exc_info:
        assert_valid(invalid_df)
    assert (
        str(exc_info.value)
        == "Missing required columns: ['message_text', 'sender_email']"
    )


def test_column_missing_from_stored_files_is_reported(spark, tmp_path):
    table(spark).drop("platform_call_id").write.parquet(
        f"{tmp_path}/stored_messages.parquet"
    )
    with pytest.raises(ValidationError, match=r"\['platform_call_id'\]"):
        validate_messages(spark, tmp_path)


def test_validation_returns_valid_input_unchanged(spark):
    messages = table(
        spark, make_message(2, sender=""), make_message(3, message_sequence=None)
    )
    for valid_df in (
        messages,
        messages.drop("row_num", "export_id"),
        messages.filter("false"),
    ):
        assert assert_valid(valid_df) is valid_df
