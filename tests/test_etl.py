"""Test the pipeline end to end, from Python and from the CLI."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from farelake.cli import main
from farelake.schema import TRIP_COLUMNS
from farelake.settings import SettingsError, load_settings
from tests.builders import HEADER, csv_line


@pytest.fixture
def source(tmp_path):
    """Write synthetic CSVs with a duplicate, an invalid trip, an unparseable count and missing columns."""
    source_dir = tmp_path / "source"
    (source_dir / "2015").mkdir(parents=True)
    (source_dir / "a.csv").write_text(
        f"{HEADER}\n{csv_line()}\n{csv_line(passenger_count='0')}\n"
    )
    february_lines = [
        csv_line("2015-02-01 00:00"),
        csv_line(),
        csv_line(passenger_count="many"),
    ]
    (source_dir / "2015" / "b.csv").write_text("\n".join([HEADER, *february_lines]))
    old_schema_lines = [
        line.rsplit(",", 4)[0] for line in (HEADER, csv_line("2015-03-01 00:00"))
    ]
    (source_dir / "old.csv").write_text("\n".join(old_schema_lines))
    return source_dir


@pytest.fixture
def settings_file(source, tmp_path):
    # The credentials are dummy values.
    secret = {"database": uuid.uuid4().hex, "username": "loader", "password": "made-up"}
    (tmp_path / "secret.json").write_text(json.dumps(secret))
    folder_names = ("source", "bronze", "silver", "gold", "runs")
    lines = [
        "[folders]",
        *(f"{name} = '{tmp_path / name}'" for name in folder_names),
        "[serving]",
        f"secret_file = '{tmp_path / 'secret.json'}'",
        "url = 'jdbc:derby:memory:${database};create=true'",
        "table = 'trips'",
        "properties = {user = '${username}', password = '${password}', batchsize = 100}",
    ]
    (tmp_path / "settings.toml").write_text("\n".join(lines))
    return tmp_path / "settings.toml"


def test_every_job_runs_from_cli(spark, settings_file, source, capsys, monkeypatch):
    def run_cli(command, *options):
        main([command, str(settings_file), *options])
        return json.loads(capsys.readouterr().out)

    assert run_cli("run", "--name", "monday")["serving"] == {"rows_loaded": 3}
    trip_counts = [
        (row["trip_month"], row["total_trips"]) for row in run_cli("validate")
    ]
    assert trip_counts == [(1, 1), (1, 1), (2, 1)]

    (source / "late.csv").write_text(f"{HEADER}\n{csv_line(cab_id='8')}\n")
    assert run_cli("run", "--name", "monday")["bronze"]["files"] == 3
    assert run_cli("run", "--stage", "bronze")["bronze"]["files"] == 4
    assert run_cli("backfill", "2015", "1") == {"rows": 3}
    assert run_cli("compact") == {"months": []}
    assert run_cli("summarize") == {"days": 2}
    with pytest.raises(RuntimeError, match="spark.sql.catalogImplementation"):
        run_cli("register")
    monkeypatch.setattr("farelake.cli.require_lasting_catalog", lambda spark: None)
    assert [spark.table(name).count() for name in run_cli("register")] == [4, 2]


@pytest.mark.parametrize(
    "right, wrong", [("gold =", "golden ="), ("[serving]", "[server]")]
)
def test_misspelled_setting_raises_error(settings_file, right, wrong):
    settings_file.write_text(settings_file.read_text().replace(right, wrong))
    with pytest.raises(SettingsError, match=wrong.strip("[]= ")):
        load_settings(settings_file)


def test_example_settings_are_complete():
    settings = load_settings(Path(__file__).parents[1] / "settings.example.toml")
    assert settings.files.columns == TRIP_COLUMNS
