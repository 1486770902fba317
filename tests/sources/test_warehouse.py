"""End-to-end tests for loading exports into the warehouse, including failure handling."""

from dataclasses import replace

import pytest

from tallyworks.commerce import queries as commerce
from tallyworks.commerce.ingest import (
    SHOP_EXPORTS,
    load_tables_with_inferred_schema,
    load_warehouse,
)
from tallyworks.commerce.tables import PRODUCTS, TRANSLATIONS
from tallyworks.players.ingest import PLAYERS_EXPORT, load_players
from tallyworks.pricing import queries as pricing
from tallyworks.pricing.ingest import LISTINGS_EXPORT, load_listings
from tallyworks.restaurants.ingest import (
    RESTAURANTS_EXPORT,
    load_country_codes,
    load_restaurants,
)
from tallyworks.sources.errors import SourceError
from tallyworks.sources.results import write_result
from tallyworks.sources.tables import Table
from tallyworks.sources.warehouse import (
    load_export,
    open_tables,
    query_warehouse,
    write_tables,
)
from tallyworks.supply import queries as supply
from tallyworks.supply.ingest import SUPPLY_ORDERS_EXPORT, load_supply_orders
from tests.support import (
    assert_same_rows,
    export_csv,
    read_stored_rows,
    collect_tuples,
    write_csv,
)

EXPORTS_BY_LOADER = {
    load_restaurants: RESTAURANTS_EXPORT,
    load_listings: LISTINGS_EXPORT,
    load_supply_orders: SUPPLY_ORDERS_EXPORT,
    load_players: PLAYERS_EXPORT,
}


def expected_loaded_rows(warehouse, export):
    """Return the rows expected after a CSV export and load round trip of the stored table."""

    def normalize_value(value):
        if not isinstance(value, str):
            return value
        text = value.encode(export.encoding, "replace").decode(export.encoding)
        return None if text in ("", *export.missing_values) else text

    rows = read_stored_rows(warehouse, export.table)
    return [
        tuple(normalize_value(row[name]) for name in export.table.columns)
        for row in rows
    ]


@pytest.mark.parametrize("load", EXPORTS_BY_LOADER)
def test_load_preserves_exported_rows_and_schema(spark, odd_warehouse, tmp_path, load):
    export = EXPORTS_BY_LOADER[load]
    target = str(tmp_path / "warehouse")
    load(spark, export_csv(odd_warehouse, export, tmp_path), target)
    stored_df = spark.read.parquet(export.table.path(target))
    assert stored_df.dtypes == list(export.table.columns.items())
    assert_same_rows(
        collect_tuples(spark.table(export.table.name)),
        expected_loaded_rows(odd_warehouse, export),
    )


def test_commerce_load_is_full_refresh(spark, odd_warehouse, tmp_path):
    sources = {
        e.table.name: export_csv(odd_warehouse, e, tmp_path) for e in SHOP_EXPORTS
    }
    target = str(tmp_path / "warehouse")
    load_warehouse(spark, sources, target)
    counts_by_table = {
        name: counts
        for name, *counts in load_warehouse(spark, sources, target).collect()
    }
    for export in SHOP_EXPORTS:
        expected = expected_loaded_rows(odd_warehouse, export)
        assert_same_rows(collect_tuples(export.table.read(spark, target)), expected)
        assert counts_by_table[export.table.name] == [
            len(expected),
            sum(r.count(None) for r in expected),
        ]


def test_exports_unused_by_analyses_load_with_inferred_schema(spark, tmp_path):
    write_csv(
        tmp_path / "places.csv",
        [("zip", "latitude"), ("01037", "-23.5"), ("20000", "")],
    )
    counts_df = load_warehouse(
        spark, {"geolocation": str(tmp_path / "places.csv")}, str(tmp_path)
    )
    assert collect_tuples(counts_df) == [("geolocation", 2, 1)]
    assert spark.table("geolocation").dtypes == [
        ("zip", "string"),
        ("latitude", "double"),
    ]


@pytest.fixture
def loaded(spark, tmp_path):
    """Load two small tables and return their source paths and the warehouse path."""
    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("p", "cama", 5)])
    write_csv(tmp_path / "names.csv", [TRANSLATIONS.columns, ("cama", "bed")])
    sources = {
        PRODUCTS.name: f"{tmp_path}/products.csv",
        TRANSLATIONS.name: f"{tmp_path}/names.csv",
    }
    load_warehouse(spark, sources, str(tmp_path / "warehouse"))
    return sources, str(tmp_path / "warehouse")


def test_missing_file_fails_load_before_any_write(spark, loaded, tmp_path):
    sources, target = loaded
    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("new", "cama", 6)])
    with pytest.raises(SourceError, match="gone.csv"):
        load_warehouse(
            spark, sources | {TRANSLATIONS.name: f"{tmp_path}/gone.csv"}, target
        )
    assert collect_tuples(open_tables(spark, [PRODUCTS], target)[PRODUCTS.name]) == [
        ("p", "cama", 5)
    ]


def test_incomplete_load_blocks_reads_until_rerun(spark, loaded, tmp_path):
    sources, target = loaded
    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("q", "cama", "heavy")])
    with pytest.raises(
        SourceError, match="'heavy' in column 'product_weight_g' is not a bigint$"
    ):
        load_warehouse(spark, sources, target)
    with pytest.raises(SourceError, match="category_translation .* did not finish"):
        open_tables(spark, [TRANSLATIONS], target)

    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("q", "cama", 9)])
    load_warehouse(spark, sources, target)
    tables = open_tables(spark, [PRODUCTS, TRANSLATIONS], target)
    assert list(map(collect_tuples, tables.values())) == [
        [("q", "cama", 9)],
        [("cama", "bed")],
    ]


def test_malformed_file_raises_single_line_error(spark, tmp_path):
    # Both files are synthetic and intentionally malformed.
    write_csv(tmp_path / "short.csv", [PRODUCTS.columns, ("only one field",)])
    (tmp_path / "text.xlsx").write_text("not a workbook")
    with pytest.raises(SourceError, match=r"^.*short\.csv.*$"):
        load_warehouse(spark, {PRODUCTS.name: f"{tmp_path}/short.csv"}, str(tmp_path))
    with pytest.raises(
        SourceError, match=r"^.*text\.xlsx is not a readable workbook.*$"
    ):
        load_country_codes(spark, f"{tmp_path}/text.xlsx", str(tmp_path))


def test_open_tables_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="shop_products has not been loaded"):
        open_tables(spark, [PRODUCTS], str(tmp_path))
    assert not list(tmp_path.iterdir())
    write_tables(
        spark, {PRODUCTS.name: spark.range(1).toDF("product_weight_g")}, str(tmp_path)
    )
    with pytest.raises(
        SourceError, match="lacks the columns product_id, product_category_name"
    ):
        open_tables(spark, [PRODUCTS], str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_write_rejects_unsafe_output_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_result(spark.range(1), str(tmp_path / "results"), name)
    with pytest.raises(ValueError):
        write_tables(spark, {name: spark.range(1)}, str(tmp_path / "warehouse"))


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    unmanaged_files = [
        tmp_path / "sales" / "ledger.csv",
        tmp_path / "sales.parquet" / "ledger.csv",
    ]
    for file in unmanaged_files:
        write_csv(file, [["keep"]])
    for _ in range(2):
        with pytest.raises(SourceError, match="not written by tallyworks"):
            write_result(spark.range(1), str(tmp_path), "sales")
        with pytest.raises(SourceError, match="not written by tallyworks"):
            write_tables(spark, {"sales": spark.range(1)}, str(tmp_path))
    assert all(file.read_text() == "keep\n" for file in unmanaged_files)


def test_rerun_archives_previous_result_and_failed_rerun_leaves_it_current(
    spark, tmp_path
):
    first_df = write_result(spark.range(2), str(tmp_path), "sales")
    with pytest.raises(Exception, match="stopped"):
        write_result(
            first_df.filter("raise_error('stopped') IS NULL"), str(tmp_path), "sales"
        )
    assert sorted(collect_tuples(first_df)) == [(0,), (1,)]

    assert collect_tuples(
        write_result(first_df.filter("id = 1"), str(tmp_path), "sales")
    ) == [(1,)]
    (archived_path,) = tmp_path.glob("_history/sales/[!_]*")
    assert sorted(collect_tuples(spark.read.parquet(str(archived_path)))) == [
        (0,),
        (1,),
    ]


def test_reload_archives_previous_table(spark, loaded, tmp_path):
    sources, target = loaded
    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("q", "cama", 9)])
    load_warehouse(spark, sources, target)
    assert collect_tuples(PRODUCTS.read(spark, target)) == [("q", "cama", 9)]
    (archived_path,) = tmp_path.glob("warehouse/_history/shop_products.parquet/*")
    assert collect_tuples(spark.read.parquet(str(archived_path))) == [("p", "cama", 5)]


def test_query_reports_missing_column(spark, tiny_warehouse, tmp_path):
    table = SUPPLY_ORDERS_EXPORT.table
    order_lines_df = table.read(spark, tiny_warehouse).drop("late_delivery_risk")
    order_lines_df.write.parquet(table.path(str(tmp_path)))
    with pytest.raises(SourceError, match="lacks the columns late_delivery_risk"):
        supply.overall_late_rate(spark, str(tmp_path))


def test_queries_handle_prices_inferred_as_bigint(spark, tmp_path):
    listing = (1, "2018-01-01", "name", "A", 200, 150, 4, "brand", "")
    write_csv(tmp_path / "crawl.csv", [LISTINGS_EXPORT.table.columns, listing])
    export = replace(LISTINGS_EXPORT, infer=True)
    stored_df = load_export(spark, export, f"{tmp_path}/crawl.csv", str(tmp_path))
    assert ("retail_price", "bigint") in stored_df.dtypes
    assert collect_tuples(pricing.category_overview(spark, str(tmp_path))) == [
        ("A", 1, 200.0, 150.0, 25.0)
    ]


def test_read_rejects_lossy_cast_to_bigint(spark, tmp_path):
    write_csv(tmp_path / "products.csv", [PRODUCTS.columns, ("p", "cama", 2.5)])
    load_tables_with_inferred_schema(
        spark, {PRODUCTS.name: f"{tmp_path}/products.csv"}, str(tmp_path)
    )
    with pytest.raises(
        Exception, match="product_weight_g of table shop_products .* not a bigint"
    ):
        PRODUCTS.read(spark, str(tmp_path)).collect()


def test_partial_schema_load_keeps_all_columns_and_reports_control_totals(
    spark, tmp_path
):
    header = ("code", "zip", "weight", "price", "seen", "blank")
    rows = [
        (12, "01000", 3, 1, "2018-01-02 03:04:05", ""),
        (345, "🙂", "", 0.25, "", ""),
    ]
    write_csv(tmp_path / "parcels.csv", [header, *rows])
    sources = {"parcels": f"{tmp_path}/parcels.csv"}
    declared_table = Table("parcels", {"code": "string"})
    assert collect_tuples(
        load_tables_with_inferred_schema(
            spark, sources, str(tmp_path), [declared_table]
        )
    ) == [
        ("parcels", "code", "string", 2, 0, 5.0),
        ("parcels", "zip", "string", 2, 0, 6.0),
        ("parcels", "weight", "bigint", 2, 1, 3.0),
        ("parcels", "price", "double", 2, 0, 1.25),
        ("parcels", "seen", "timestamp_ntz", 2, 1, None),
        ("parcels", "blank", "string", 2, 2, None),
    ]


def test_analyses_run_on_fully_inferred_schemas(spark, tiny_warehouse, tmp_path):
    sources = {
        e.table.name: export_csv(tiny_warehouse, e, tmp_path) for e in SHOP_EXPORTS
    }
    load_tables_with_inferred_schema(spark, sources, str(tmp_path))
    for query in (commerce.monthly_revenue_growth, commerce.revenue_reconciliation):
        assert_same_rows(
            collect_tuples(query(spark, str(tmp_path))),
            collect_tuples(query(spark, tiny_warehouse)),
        )


def test_new_session_queries_warehouse_by_table_name(spark, loaded):
    join_sql = """
        SELECT product_id, product_category_name_english
        FROM shop_products JOIN category_translation USING (product_category_name)
        WHERE :weight IS NULL OR product_weight_g = :weight;
    """
    session = spark.newSession()
    assert collect_tuples(
        query_warehouse(session, loaded[1], join_sql, {"weight": None})
    ) == [("p", "bed")]
    assert (
        collect_tuples(query_warehouse(session, loaded[1], join_sql, {"weight": 6}))
        == []
    )
    order_by_sql = "SELECT id FROM range(0, 9, 1, 3) ORDER BY id DESC -- a comment"
    assert collect_tuples(query_warehouse(session, loaded[1], order_by_sql)) == [
        (8 - n,) for n in range(9)
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO shop_products VALUES ('q', 'cama', 1)",
        "WITH new AS (SELECT 'q', 'cama', 1) INSERT OVERWRITE shop_products SELECT * FROM new",
        "SELECT 1); DROP VIEW shop_products; (SELECT 1",
    ],
)
def test_query_warehouse_rejects_write_statements(spark, loaded, statement):
    with pytest.raises(SourceError, match="read-only"):
        query_warehouse(spark, loaded[1], statement)
    assert collect_tuples(PRODUCTS.read(spark, loaded[1])) == [("p", "cama", 5)]


def test_query_warehouse_raises_if_never_loaded(spark, tmp_path):
    with pytest.raises(SourceError, match="has not been loaded"):
        query_warehouse(spark, str(tmp_path / "absent"), "SELECT 1")
