"""Jobs that append form submissions to the order table and fetch nutrition facts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.operators.numbering import with_sequential_ids
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.intake import new_orders, find_rejected_runs
from spanbook.sources.catalog_table import CatalogTable
from spanbook.sources.landed import read_table, table_path
from spanbook.sources.nutrition_service import NutritionService
from spanbook.sources.scratch import scratch_scope, work_folder
from spanbook.sources.store import Append, TableStore

log = logging.getLogger(__name__)

ORDERS = "drink_orders"
REJECTED_FORMS = "refused_forms"
RESPONSES = "nutrition_responses"
# Orders that predate form logging have an order_id; orders created from a form have its run_id.
ORDER_SCHEMA = (
    "order_id bigint, run_id bigint, ordered_at timestamp_ntz, ingredients string, "
    "name_on_order string"
)


def open_order_store(
    spark: SparkSession, target_path: str, seed_path: str | None = None
) -> TableStore:
    """Open the store at ``target_path``, seeding a new order table from ``seed_path`` if given."""
    store = TableStore(spark, target_path)
    if seed_path and ORDERS not in store:
        store.adopt(ORDERS, seed_path, ORDER_SCHEMA, added=["run_id"])
    return store


def take_orders(form_runs: DataFrame, catalog: Catalog, store: TableStore) -> None:
    """Append accepted form runs to the order table and record rejected runs with their reason.

    Runs already in either table are skipped, so the job is idempotent. It can be rerun on the same
    or an extended log, even after the catalog has changed.
    """
    null_order_id = F.lit(None).cast("bigint").alias("order_id")
    orders = _filter_unprocessed_runs(new_orders(form_runs, catalog), store).select(
        null_order_id, "*"
    )
    rejected_df = _filter_unprocessed_runs(
        find_rejected_runs(form_runs, catalog), store
    )
    store.commit({ORDERS: Append(orders), REJECTED_FORMS: Append(rejected_df)})
    counts = [store.parts(table)[-1].count() for table in (ORDERS, REJECTED_FORMS)]
    log.info("%s: %d orders appended, %d forms refused", store.root, *counts)


def append_to_order_table(
    form_runs: DataFrame, catalog: Catalog, table: CatalogTable, store: TableStore
) -> None:
    """Append accepted runs to a shared table with ``ORDER_SCHEMA``, and rejected runs to ``store``.

    New order ids continue from the table's maximum id, so only one job may append at a time.
    As in :func:`take_orders`, runs already in either destination are skipped.
    """
    existing_df = table.read()
    with scratch_scope(table.spark):
        accepted_df = _exclude_runs(
            _filter_unprocessed_runs(new_orders(form_runs, catalog), store), existing_df
        )
        rejected_df = _exclude_runs(
            _filter_unprocessed_runs(find_rejected_runs(form_runs, catalog), store),
            existing_df,
        )
        max_order_id = existing_df.agg(F.max("order_id")).first()[0] or 0
        orders = with_sequential_ids(accepted_df, "order_id", first=max_order_id + 1)
        store.commit({REJECTED_FORMS: Append(rejected_df)})
        if n_orders := orders.count():
            table.append(orders)
    n_rejected = store.parts(REJECTED_FORMS)[-1].count()
    log.info(
        "%s: %d orders appended, %d forms refused", table.name, n_orders, n_rejected
    )


def _filter_unprocessed_runs(form_runs: DataFrame, store: TableStore) -> DataFrame:
    for table in (ORDERS, REJECTED_FORMS):
        if table in store:
            form_runs = _exclude_runs(form_runs, store.read(table))
    return form_runs


def _exclude_runs(form_runs: DataFrame, processed_df: DataFrame) -> DataFrame:
    return form_runs.join(processed_df.select("run_id").dropna(), "run_id", "left_anti")


def fetch_nutrition(
    form_runs: DataFrame, catalog: Catalog, service: NutritionService, store: TableStore
) -> None:
    """Query the service once per search term for the selected fruits and append the responses.

    Failures are stored like any other response, so one failing term does not block the rest.
    """
    selected_fruits = form_runs.select(
        F.explode("selections").alias("fruit_name")
    ).distinct()
    search_terms = selected_fruits.join(catalog.search_terms(), "fruit_name")
    store.commit({RESPONSES: Append(service.ask(search_terms))})


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after appending all valid form submissions."""
    store = open_order_store(
        spark, work_folder(spark, ORDERS), table_path(data_dir, ORDERS)
    )
    take_orders(
        read_table(spark, data_dir, "form_runs"), read_catalog(spark, data_dir), store
    )
    return store.read(ORDERS)
