from dataclasses import replace

import pytest

from tallyworks.cli import REPORTS, STREAMS, main
from tallyworks.players.ingest import PLAYERS_EXPORT
from tallyworks.supply.tables import SUPPLY_ORDERS
from tests.support import export_csv, values


def test_list_shows_every_analysis_and_stream(capsys):
    assert main(["list"]) == 0
    words = capsys.readouterr().out.split()
    assert {*STREAMS, *(name for r in REPORTS.values() for name in r.analyses)} <= set(
        words
    )


def test_load_then_run_one_analysis_with_parameters(
    spark, tiny_warehouse, tmp_path, capsys
):
    export = replace(PLAYERS_EXPORT, headers={"player_id": "Licence No."})
    source_args = [
        "--source",
        f"players={export_csv(tiny_warehouse, export, tmp_path)}",
    ]
    csv_args = ["--infer-types", "--header", "player_id=Licence No."]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["load", "players", *warehouse_args, *source_args, *csv_args]) == 0
    assert "|players   |300 " in capsys.readouterr().out

    report_args = [
        "--analysis",
        "filtered_scouting",
        "--parameters",
        '{"position": "SUB", "limit": 4}',
    ]
    report_args += ["--output", str(tmp_path)]
    assert (
        main(
            [
                "report",
                "players",
                *warehouse_args,
                *source_args,
                *csv_args,
                *report_args,
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "filtered_scouting"))
    assert values(output_df, "team_position") == ["SUB"] * 4

    sql_args = [
        "SELECT count(*) FROM players WHERE age > :age",
        "--parameters",
        '{"age": 99}',
    ]
    assert main(["sql", *warehouse_args, *sql_args]) == 0
    assert "|       0|" in capsys.readouterr().out

    assert main(["profile", str(tmp_path / "filtered_scouting")]) == 0
    assert "|team_position|string " in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(
    spark, tiny_warehouse, tmp_path, capsys
):
    SUPPLY_ORDERS.read(spark, tiny_warehouse).write.parquet(str(tmp_path / "arrivals"))
    path_args = [
        "--location",
        f"{tmp_path}/rates",
        "--source",
        f"supply_orders={tmp_path}/arrivals",
    ]
    assert main(["stream", "daily_late_rate", *path_args, "--show", "1"]) == 0
    assert "late_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "report supply --warehouse {0} --output {0} --analysis nope",
            "Unknown analysis nope",
        ),
        ("report commerce --warehouse {0} --output {0}", "has not been loaded"),
        (
            "load pricing --warehouse {0} --source listings={0}/gone",
            "No files for table listings",
        ),
        (
            "load supply --warehouse {0} --source supply_order={0}",
            "Unknown table supply_order",
        ),
        (
            "stream valuation --location {0} --source players={0}",
            "players, value_model",
        ),
    ],
)
def test_invalid_command_exits_with_error_message(
    spark, tmp_path, capsys, command, message
):
    assert main(command.format(tmp_path).split()) == 1
    assert message in capsys.readouterr().err
