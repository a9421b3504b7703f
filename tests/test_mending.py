"""Tests that the cost of replaying rejects scales with the number of corrected emails."""

from datetime import date, datetime

from spanbook.jobs import mending
from spanbook.plans.leave.template import valid_periods
from tests.support import Tables, assert_same_rows

YEAR = (date(2024, 1, 1), date(2024, 12, 31))


def test_revalidates_only_rows_with_corrected_emails(spark, tmp_path, monkeypatch):
    emails = enumerate(["ana", "BO", "nobody"])
    rows = [(n, 1, datetime(2025, 7, 1), email, *map(str, YEAR)) for n, email in emails]
    tables = Tables.write(
        tmp_path, leave_template_rows=rows, employees=[(1, "ana"), (2, "bo")]
    )
    validated_emails = []

    def spy_valid_periods(template_df):
        validated_emails.extend(row.email_empleado for row in template_df.collect())
        return valid_periods(template_df)

    monkeypatch.setattr(mending, "valid_periods", spy_valid_periods)
    assert_same_rows(
        mending.reject_replay(spark, tables.folder),
        [("BO", *YEAR, "bo", "SAVED"), ("nobody", *YEAR, None, "NO_EMPLOYEE")],
    )
    assert validated_emails == ["BO"]
