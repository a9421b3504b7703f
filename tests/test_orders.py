"""Tests for order intake reruns, large catalogs, and nutrition service requests and responses."""

import io
import urllib.error
import urllib.request
from datetime import datetime

import pytest

from spanbook.jobs.orders import (
    ORDERS,
    REJECTED_FORMS,
    RESPONSES,
    fetch_nutrition,
    take_orders,
)
from spanbook.plans.orders.catalog import Catalog
from spanbook.plans.orders.ingredients import split_ingredients
from spanbook.plans.orders.ingredients_sql import ORDER_TOKENS
from spanbook.plans.orders.intake import new_orders
from spanbook.plans.orders.nutrition import parse_responses
from spanbook.sources.landed import read_tables
from spanbook.sources.nutrition_service import NutritionService, http_get
from spanbook.sources.store import TableStore
from spanbook.streaming.orders_sql import NEW_ORDERS
from tests.support import assert_same_rows, create_df, collect_tuples

NOON = datetime(2025, 7, 1, 12)
NULL_VALUES = (None,) * 5
# The malformed response bodies are synthetic.
RESPONSE_BODY_CASES = {
    '{"family": "A\\u00f1\\"", "nutrition": {"fat": 1e-1, "calories": 52}}': (
        ("OK", 'Añ"', 52.0, None, 0.1, None)
    ),
    '\n{"nutrition": {"sugar": "9", "calories": [1], "fat": "NaN", "protein": -2}, "family": 5} ': (
        ("OK", None, None, None, None, -2.0)
    ),
    '{"nutrition": {"Fat": 1}, "Family": "A", "seal": 1}': ("OK", *NULL_VALUES),
    **dict.fromkeys(
        [
            "{}",
            '{"family": "A"}',
            '{"nutrition": []}',
            '{"nutrition": ""}',
            '{"Nutrition": {}}',
        ],
        ("NO_FACTS", *NULL_VALUES),
    ),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "<p>",
            '[{"nutrition": {}}]',
            '{"nutrition": {}',
            "{'nutrition': {}}",
        ]
        + [
            '{"nutrition": {}} x',
            '{"nutrition": {}},{}',
            '{"nutrition": {}}]',
            '{"a": NaN}',
        ]
        + ['{"nutrition": {},}', '{"a": 01}', '{"a": "\n"}', "{a: 1}", "{} // note"],
        ("BAD_JSON", *NULL_VALUES),
    ),
}


def submitted(spark, *selections):
    runs = [
        (n, 1, NOON, NOON, "O'B", fruits, True) for n, fruits in enumerate(selections)
    ]
    return create_df(spark, runs, "form_runs")


def build_catalog(spark, **search_terms):
    options = [
        (option_id, *option) for option_id, option in enumerate(search_terms.items())
    ]
    return Catalog(create_df(spark, options, "fruit_options"))


def test_each_form_run_is_processed_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    take_orders(
        submitted(spark, ["Fig", "Fig"], ["Kiwi"]),
        build_catalog(spark, Fig=None),
        store,
    )
    extended_runs_df = submitted(spark, ["Fig", "Fig"], ["Kiwi"], ["Kiwi"])
    take_orders(extended_runs_df, build_catalog(spark, Kiwi=None), store)
    assert_same_rows(
        store.read(ORDERS),
        [(None, 0, NOON, "Fig Fig ", "O'B"), (None, 2, NOON, "Kiwi ", "O'B")],
    )
    assert collect_tuples(store.read(REJECTED_FORMS)) == [
        (1, "O'B", 1, "UNKNOWN_FRUIT", 1)
    ]


@pytest.mark.usefixtures("plain_shuffles")
def test_catalog_too_large_to_broadcast_returns_same_rows(spark, odd_tables, capsys):
    table_names = ("fruit_options", "form_runs", "drink_orders")
    options_df, runs_df, orders_df = read_tables(spark, odd_tables.folder, *table_names)
    catalog = Catalog(options_df, max_small_bytes=10)
    for df, sql in (
        (new_orders(runs_df, catalog), NEW_ORDERS),
        (split_ingredients(orders_df, catalog), ORDER_TOKENS),
    ):
        df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_same_rows(df, odd_tables.sql(sql, df.columns))


def test_response_body_must_be_single_valid_json_object(spark):
    responses = [
        (n, "fig", NOON, 200, body) for n, body in enumerate(RESPONSE_BODY_CASES)
    ]
    parsed_df = parse_responses(
        create_df(spark, responses, "nutrition_responses")
    ).orderBy("response_id")
    assert (
        dict(zip(RESPONSE_BODY_CASES, (row[3:] for row in collect_tuples(parsed_df))))
        == RESPONSE_BODY_CASES
    )


def test_fetches_each_selected_term_and_records_failures(spark, tmp_path):
    # Fake service: the HTTP status of each attempt, by search term. None simulates a timeout.
    statuses = {
        "a%2Fb%20c": [200],
        "slow": [None, 429, 200],
        "gone": [404],
        "down": [503, 500, None],
    }

    def fake_get(url, timeout):
        status = statuses[url.removeprefix("https://service.invalid/")].pop(0)
        if status is None:
            raise TimeoutError
        return status, url

    catalog = build_catalog(
        spark, A="a/b c", B="a/b c", C="slow", D="gone", E="down", F=None, G="x"
    )
    service = NutritionService("https://service.invalid/", pause=0, get=fake_get)
    store = TableStore(spark, str(tmp_path))
    fetch_nutrition(
        submitted(spark, list("ABC"), [*"ADEFZ", None], None), catalog, service, store
    )
    assert_same_rows(
        store.read(RESPONSES).select("search_on", "http_status", "attempts"),
        [("a/b c", 200, 1), ("slow", 200, 3), ("gone", 404, 1), ("down", None, 3)],
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO("¿qué?".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get("https://service.invalid/fig", timeout=1) == (404, "¿qué?")
