"""Tests for writes to shared JDBC and catalog tables."""

import pytest
from pyspark.errors import AnalysisException
from spanbook.jobs.orders import ORDER_SCHEMA, REJECTED_FORMS, append_to_order_table
from spanbook.jobs.orders_sql import ORDERS_AFTER_INTAKE
from spanbook.plans.orders.catalog import read_catalog
from spanbook.plans.orders.intake_sql import REFUSED_FORMS
from spanbook.schemas import MissingHeaderError
from spanbook.sources.catalog_table import CatalogTable, UnsupportedTableError
from spanbook.sources.landed import read_tables
from spanbook.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
)

PAIR_SCHEMA = "id bigint, n int"
INITIAL_ROWS = [(1, 10), (1, 10), (2, 20), (None, 30)]


def list_table_names(spark, url):
    names_df = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    return [name.lower() for (name,) in collect_tuples(names_df)]


def test_failed_operations_leave_catalog_tables_unchanged(spark, catalog_database):
    unpartitioned_table = f"{catalog_database}.plain"
    partitioned_table = f"{catalog_database}.divided"
    create_df(spark, INITIAL_ROWS, PAIR_SCHEMA).write.saveAsTable(unpartitioned_table)
    create_df(spark, INITIAL_ROWS, PAIR_SCHEMA).write.saveAsTable(
        partitioned_table, partitionBy="n"
    )
    keys_df = create_df(spark, [(1,)], "id bigint")
    overflow_df = spark.sql("SELECT 3 id, 1e12 n")

    with pytest.raises(AnalysisException, match="absent"):
        CatalogTable(spark, f"{catalog_database}.absent", PAIR_SCHEMA)
    with pytest.raises(MissingHeaderError, match="plain lacks the columns: number"):
        CatalogTable(spark, unpartitioned_table, PAIR_SCHEMA, {"n": "number"})
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        CatalogTable(spark, unpartitioned_table, PAIR_SCHEMA).delete_and_insert(
            keys_df, overflow_df
        )
    with pytest.raises(UnsupportedTableError):
        CatalogTable(spark, partitioned_table, PAIR_SCHEMA).delete_and_insert(
            keys_df, create_df(spark, [], PAIR_SCHEMA)
        )
    assert_same_rows(
        spark.table(unpartitioned_table).union(spark.table(partitioned_table)),
        INITIAL_ROWS * 2,
    )


def test_order_append_is_idempotent_and_assigns_unique_ids(
    spark, sample_tables, catalog_database, tmp_path
):
    runs_df, stored_df = read_tables(
        spark, sample_tables.folder, "form_runs", "drink_orders"
    )
    stored_df.selectExpr("*", "bigint(NULL) AS run_id").write.saveAsTable(
        f"{catalog_database}.orders"
    )
    table = CatalogTable(spark, f"{catalog_database}.orders", ORDER_SCHEMA)
    catalog = read_catalog(spark, sample_tables.folder)
    store = TableStore(spark, str(tmp_path))

    previous_orders = collect_tuples(table.read())
    for batch_df in (runs_df.filter("run_id % 2 = 0"), runs_df, runs_df):
        append_to_order_table(batch_df, catalog, table, store)
        orders = collect_tuples(table.read())
        assert set(previous_orders) <= set(orders)
        previous_orders = orders
    expected = sample_tables.sql(ORDERS_AFTER_INTAKE)
    assert_same_rows([row[1:] for row in orders], [row[1:] for row in expected])
    assert len({row[0] for row in orders} - {None}) == len(orders)
    assert_same_rows(store.read(REJECTED_FORMS), sample_tables.sql(REFUSED_FORMS))
