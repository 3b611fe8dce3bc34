"""The command line: its zone-to-area option, and every step run on its own."""

from __future__ import annotations

import json

from voltcast.__main__ import _areas, main


def test_areas_always_hold_the_fixed_entry():
    assert _areas(None) == {"DE": "DE_LU"}
    assert _areas("FR=FR, DK1=DK_1") == {"DE": "DE_LU", "FR": "FR", "DK1": "DK_1"}
    assert _areas("DE=XX") == {"DE": "XX"}


def test_steps_run_one_at_a_time(spark, small, tmp_path, stored_responses, capsys):
    tables = tmp_path / "tables"
    for name, rows in zip(("forecast_responses", "capacity_cells", "generation_responses"), stored_responses):
        rows.write.parquet(str(tables / f"{name}.parquet"))
    places = {f"--{k}": str(tmp_path / k) for k in ("weather-store", "generation-store", "models", "quarantine", "progress")}

    def run(command, *options, **more):
        given = [x for o in options for x in (o, places.get(o, str(tables)))]
        assert main([command, *given, *[x for k, v in more.items() for x in (f"--{k.replace('_', '-')}", str(v))]]) == 0
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    stores = ("--weather-store", "--generation-store", "--models")
    assert run("weather", "--tables", "--weather-store", "--quarantine") == {"weather_rows": 6, "quarantined": 0}
    assert run("generation", "--tables", "--generation-store")["generation_rows"] > 0
    assert "comparison_rows" in run("build", *stores)
    assert run("test", *stores, as_of="2026-06-30T12:00:00+00:00")["tests"] == 21
    assert run("backfill", "--tables", *stores, "--quarantine", "--progress", max_days=1) == {"days_completed": 1}

    units = tmp_path / "units"
    spark.createDataFrame(
        [("wind", 50.1, 8.1, 5.0, "exact")],
        "technology string, latitude double, longitude double, capacity_mw double, location_source string",
    ).write.parquet(str(units))
    cells = tmp_path / "new-cells"
    assert run("grid", "--tables", units=units, out=tmp_path / "grid", cells=cells)["cells"] == 1
    places |= {"--weather-store": str(tmp_path / "second-store"), "--quarantine": str(tmp_path / "second-quarantine")}
    assert run("weather", "--tables", "--weather-store", "--quarantine", cells=cells)["weather_rows"] == 6
    assert {r["wind_mw"] for r in spark.read.parquet(places["--weather-store"]).collect()} == {5.0}
