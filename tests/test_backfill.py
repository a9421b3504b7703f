"""Test the bulk backfill against a Python reference that loads uploads sequentially."""

import random
from datetime import date, datetime, timedelta

import pytest

from spanbook.jobs.maintenance import leave_backfill_by_upload
from spanbook.operators.replay import replay_offers
from spanbook.operators.skew import MIN_HOT_ROWS
from spanbook.plans.leave import backfill
from tests.brute_force import covers, periods_overlap, simulate_loads, get_typed_batches
from tests.support import Tables, assert_same_rows, create_df

PERIOD_SCHEMA = "person string, period_start date, period_end date"


def test_backfill_matches_sequential_loads(spark, tables):
    expected = simulate_loads(
        tables, get_typed_batches(tables, "upload_id", "min(uploaded_at)")
    )
    assert_same_rows(leave_backfill_by_upload(spark, tables.folder), expected)


def test_replays_only_overlapping_periods_with_different_dates(
    spark, tmp_path, monkeypatch
):
    years = [(date(year, 1, 1), date(year, 12, 31)) for year in range(2020, 2025)]
    uploaded = [
        years[1],
        years[1],
        years[2],
        years[3],
        (date(2023, 12, 31), date(2024, 3, 1)),
    ]
    rows = [
        (n, n, datetime(2025, 7, 9 - n), "ana", *map(str, period))
        for n, period in enumerate(uploaded)
    ]
    existing = [(1, *years[0]), (1, *years[1]), (1, *years[4]), (1, None, years[2][1])]
    tables = Tables.write(
        tmp_path,
        leave_template_rows=rows,
        employees=[(1, "ana")],
        leave_balances=existing,
    )
    replayed_upload_ids = []

    def spy_on_replay(existing_df, incoming_df, *args):
        replayed_upload_ids.extend(row.upload_id for row in incoming_df.collect())
        return replay_offers(existing_df, incoming_df, *args)

    monkeypatch.setattr(backfill, "replay_offers", spy_on_replay)
    expected = simulate_loads(
        tables, get_typed_batches(tables, "upload_id", "min(uploaded_at)")
    )
    assert_same_rows(leave_backfill_by_upload(spark, tables.folder), expected)
    assert sorted(replayed_upload_ids) == [3, 4]


def test_backfill_handles_hot_key_with_thousands_of_uploads(spark, tmp_path):
    rng, rows = random.Random(0), []
    for upload_id in range(3 * MIN_HOT_ROWS):
        start = date(2020, 1, 1) + timedelta(rng.randrange(2000))
        dates = map(str, (start, start + timedelta(rng.randint(1, 30))))
        rows.append(
            (
                upload_id,
                upload_id,
                datetime(2025, 7, 1 + upload_id % 28),
                "busy",
                *dates,
            )
        )
    tables = Tables.write(tmp_path, leave_template_rows=rows, employees=[(1, "busy")])
    expected = simulate_loads(
        tables, get_typed_batches(tables, "upload_id", "min(uploaded_at)")
    )
    assert_same_rows(leave_backfill_by_upload(spark, tables.folder), expected)


@pytest.mark.parametrize("min_hot_offers", [20, MIN_HOT_ROWS], ids=["cut", "whole"])
def test_replay_matches_reference_with_and_without_chunking(spark, min_hot_offers):
    rng = random.Random(0)

    def generate_period():
        start = date(2024, 1, 1) + timedelta(rng.randrange(300))
        person = rng.choice(["busy"] * 9 + [str(rng.randrange(5))])
        return person, start, start + timedelta(rng.randint(1, rng.choice([5, 5, 40])))

    existing = [generate_period() for _ in range(40)]
    incoming = [(*generate_period(), seq) for seq in range(1_200)]

    active, accepted = set(existing), {}
    for person, *dates, seq in incoming:
        overlapping = {
            other
            for other in active
            if other[0] == person and periods_overlap(dates, other[1:])
        }
        covered = {other for other in overlapping if covers(dates, other[1:])}
        active -= covered
        if overlapping == covered:
            active.add((person, *dates))
            accepted[person, *dates] = seq

    replayed_df = replay_offers(
        create_df(spark, existing, PERIOD_SCHEMA),
        create_df(spark, incoming, f"{PERIOD_SCHEMA}, turn bigint"),
        "person",
        ["turn"],
        min_hot_offers,
    )
    assert_same_rows(
        replayed_df, [(*key, seq, key in active) for key, seq in accepted.items()]
    )
