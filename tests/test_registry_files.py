"""Registry export files read with the XML reader equal the element table they were written from."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from voltcast.operators import registry
from voltcast.sources.registry_files import read_export


def write_export(folder: str, small: str, encoding: str = "utf-8") -> None:
    rows = pq.read_table(os.path.join(small, "registry_elements.parquet")).to_pylist()
    files = defaultdict(list)
    for r in rows:
        files[r["source_file"]].append(r["unit_xml"])
    for name, elements in files.items():
        root = "EinheitenWind" if name.startswith("EinheitenWind") else "EinheitenSolar"
        with open(os.path.join(folder, name), "w", encoding=encoding) as f:
            f.write(f'<?xml version="1.0" encoding="{encoding}"?>\n')
            f.write(f"<{root}>\n" + "\n".join(elements) + f"\n</{root}>\n")


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_export_files_round_trip(spark, small, tmp_path, encoding):
    write_export(str(tmp_path), small, encoding)
    table = spark.read.parquet(os.path.join(small, "registry_elements.parquet"))
    want = sorted(map(tuple, registry.parse_registry_elements(table).collect()), key=repr)
    got = sorted(map(tuple, read_export(spark, str(tmp_path)).collect()), key=repr)
    assert got == want


def test_centroid_csv_round_trip(spark, small, tmp_path):
    from voltcast.sources.centroid_files import read_postcode_centroid_file

    rows = sorted(pq.read_table(os.path.join(small, "postcode_centroids.parquet")).to_pylist(),
                  key=lambda r: r["line_no"])
    path = tmp_path / "plz_centroids.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("plz,lat,lng\n")
        for r in rows:
            lat = "" if r["lat"] is None else repr(r["lat"])
            lng = "" if r["lng"] is None else repr(r["lng"])
            f.write(f"{r['plz']},{lat},{lng}\n")
    got = sorted(tuple(r) for r in read_postcode_centroid_file(spark, str(path)).collect())
    want = sorted((r["line_no"], r["plz"], r["lat"], r["lng"]) for r in rows)
    assert got == want


def test_files_that_are_no_shards_are_left_out(spark, small, tmp_path):
    write_export(str(tmp_path), small, "utf-8")
    want = read_export(spark, str(tmp_path)).count()
    for name in ("EinheitenSolar_1_old.xml", "EinheitenSolar_1.xml.xml", "Katalogwerte.xml"):
        (tmp_path / name).write_text("<EinheitenSolar><EinheitSolar><Postleitzahl>1</Postleitzahl></EinheitSolar></EinheitenSolar>")
    assert read_export(spark, str(tmp_path)).count() == want


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_quotes_and_blank_lines_do_not_matter(spark, tmp_path, newline):
    """Lines made up for the test."""
    from voltcast.sources.centroid_files import read_postcode_centroid_file
    from voltcast.sources.grid_files import read_capacity_grid_files

    lines = ['"a ""plz""",b,c', '"01067","51.05","13.7"', "", "01067,51.05,13.7", '"a, ""b""",,', "  ", '9,"",1']
    (tmp_path / "plz.csv").write_bytes(newline.join(lines).encode())
    got = sorted(map(tuple, read_postcode_centroid_file(spark, str(tmp_path / "plz.csv")).collect()))
    assert got == [(1, "01067", 51.05, 13.7), (2, "01067", 51.05, 13.7), (3, 'a, "b"', None, None), (4, "9", None, 1.0)]
    (tmp_path / "grid").mkdir()
    (tmp_path / "grid" / "DE.csv").write_bytes(newline.join(["lat,lon,wind_mw,solar_mw", "", '"50.0","8",1,"2.5"', "50.5,8,0,1", ""]).encode())
    cells = sorted(map(tuple, read_capacity_grid_files(spark, str(tmp_path / "grid")).collect()))
    assert cells == [("DE", 0, 50.0, 8.0, 1.0, 2.5), ("DE", 1, 50.5, 8.0, 0.0, 1.0)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "iso-8859-1"])
def test_one_file_is_read_by_several_tasks(spark, tmp_path, encoding):
    """Units made up for the test; the borders between tasks fall anywhere."""
    units = [f"<EinheitSolar>\n <Ort>Köln {i}</Ort><EinheitMastrNummer>SEE{i:05}</EinheitMastrNummer><Postleitzahl> 0{i} </Postleitzahl></EinheitSolar>" for i in range(700)]
    text = f'<?xml version="1.0" encoding="{encoding}"?>\n<EinheitenSolar>\n' + "\n".join(units) + "\n</EinheitenSolar>\n"
    (tmp_path / "EinheitenSolar_1.xml").write_bytes(text.encode(encoding))
    (tmp_path / "EinheitenWind.xml").write_text("<EinheitenWind></EinheitenWind>")
    keys = {"spark.sql.files.maxPartitionBytes": "5003", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        rows = read_export(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 8
        assert sorted((r.unit_id, r.plz_text, r.technology) for r in rows.collect()) == [(f"SEE{i:05}", f" 0{i} ", "solar") for i in range(700)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
