import pytest

from tallyworks.operators.reshape import explode_comma_separated, pivot_to_matrix
from tests.support import frame, temporary_settings, collect_tuples, values

CELL_SCHEMA = "region string, mode string, pct double"


def test_explode_keeps_duplicate_and_empty_elements(spark):
    df = frame(spark, "list string", [("a, b\N{NO-BREAK SPACE},a,",), ("",), (None,)])
    assert values(explode_comma_separated(df, "list", "piece"), "piece") == [
        "a",
        "b",
        "a",
        "",
        "",
    ]


def test_explicit_pivot_labels_define_columns_and_drop_unmatched_rows(spark):
    cells_df = frame(
        spark, CELL_SCHEMA, [("n", "Air", 1.0), (None, "Sea", 2.0), ("s", "air", 3.0)]
    )
    matrix_df = pivot_to_matrix(
        cells_df, "region", "mode", "pct", ["Sea", "Air", "Rail"]
    )
    assert matrix_df.columns == ["region", "sea", "air", "rail"]
    assert collect_tuples(matrix_df) == [
        ("n", None, 1.0, None),
        (None, 2.0, None, None),
    ]


def test_edge_case_labels_get_unique_parquet_compatible_column_names(spark, tmp_path):
    labels = ["", "Air", "Region", "a.b `c`", "air", None]
    cells_df = frame(
        spark, CELL_SCHEMA, [("n", label, float(i)) for i, label in enumerate(labels)]
    )
    pivot_to_matrix(cells_df, "region", "mode", "pct").write.parquet(
        str(tmp_path / "matrix")
    )
    written_df = spark.read.parquet(str(tmp_path / "matrix"))
    assert written_df.columns == [
        "region",
        "empty",
        "air",
        "region_2",
        "a.b `c`",
        "air_2",
        "null",
    ]
    assert collect_tuples(written_df) == [("n", 0.0, 1.0, 2.0, 3.0, 4.0, 5.0)]


def test_exceeding_pivot_max_values_raises_instead_of_truncating(spark):
    cells_df = frame(spark, CELL_SCHEMA, [("n", str(label), 1.0) for label in range(4)])
    with temporary_settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError
    ):
        pivot_to_matrix(cells_df, "region", "mode", "pct")
