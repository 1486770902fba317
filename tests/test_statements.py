"""Check that every query with a reference SQL statement returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module, resources

import pyarrow.parquet as pq
import pytest

from tallyworks.operators import joins
from tallyworks.session import run_concurrently
from tallyworks.statements import read_statement
from tests.support import ALL_TABLES, assert_matches_sql

STATEMENTS = sorted(
    (subject, file.name.removesuffix(".sql"))
    for subject in (
        "restaurants",
        "pricing",
        "supply",
        "players",
        "commerce",
        "profiling",
    )
    for file in (resources.files(f"tallyworks.{subject}") / "sql").iterdir()
    if file.name != "headline.sql"
)


def check(spark, warehouse, subject, name):
    query = getattr(import_module(f"tallyworks.{subject}.queries"), name)
    assert_matches_sql(
        query(spark, warehouse), warehouse, read_statement(subject, name)
    )


@pytest.fixture(scope="module")
def outcomes(spark, any_warehouse):
    """Return a future per check. Checks run concurrently, as one alone leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(check, spark, any_warehouse, *query)
            for query in STATEMENTS
        }


@pytest.mark.parametrize(("subject", "name"), STATEMENTS)
def test_query_matches_reference_sql(outcomes, subject, name):
    outcomes[subject, name].result()


@pytest.mark.parametrize(
    "name", ["customer_value", "top_categories", "filtered_products"]
)
def test_salting_hot_keys_preserves_results(spark, odd_warehouse, monkeypatch, name):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    check(spark, odd_warehouse, "commerce", name)


def test_queries_match_reference_sql_on_empty_tables(spark, warehouse, tmp_path):
    for table in ALL_TABLES:
        empty_table = pq.read_schema(table.path(warehouse)).empty_table()
        pq.write_table(empty_table, table.path(str(tmp_path)))
    run_concurrently(
        spark, lambda query: check(spark, str(tmp_path), *query), STATEMENTS
    )
