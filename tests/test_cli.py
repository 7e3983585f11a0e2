import pytest

from boxreel.cli import discover_jobs, main
from boxreel.plans.studies.scores import user_window_scores
from boxreel.sources.store import Store
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "load_warehouse" in discover_jobs() and all(
        name in help_text for name in discover_jobs()
    )


def test_passes_options_to_job_and_saves_result(spark, awkward, tmp_path):
    main(
        [
            "user_window_scores",
            awkward,
            "--start-after",
            "-1",
            "--end-after",
            "4",
            "--save",
            str(tmp_path),
        ]
    )
    saved_df = Store(spark, tmp_path).read("user_window_scores")
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        user_window_scores(spark, awkward, -1, 4)
    )


def test_accepts_sql_parameters_as_json(spark, awkward, capsys):
    main(
        [
            "query_warehouse",
            awkward,
            "SELECT url FROM movie WHERE movie_id = :id",
            "--values",
            '{"id": -5}',
        ]
    )
    assert "u/lonely" in capsys.readouterr().out


def test_loads_csv_into_warehouse_end_to_end(spark, tmp_path, capsys):
    landing, staging, warehouse = (
        tmp_path / name for name in ("landing", "staging", "warehouse")
    )
    landing.mkdir()
    (landing / "metaclean.csv").write_text(
        f"header\nu/1,Made-up Film{',' * 11}01/02/2020\n"
    )
    main(["stage_csv", str(landing), "--staging", str(staging)])
    main(["load_warehouse", str(staging), "--warehouse", str(warehouse), "--strict"])
    main(["read_table", str(warehouse), "movie"])
    assert "1|u/1|Made-up Film|2020-02-01|" in capsys.readouterr().out
