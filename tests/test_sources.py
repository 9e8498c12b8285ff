"""Readers and writers on small files the tests write themselves."""

import gzip
import io
import json
import os
import tempfile
import uuid
import zipfile

import pytest
from indicast.sinks.store import SnapshotStore
from indicast.sinks.typed_table import store_typed
from indicast.sources.feed_json import read_feed_files
from indicast.sources.geojson import read_geojson_shapes
from indicast.sources.landed_csv import VACCINATION_CSV_COLUMNS, read_csv_by_header, read_vaccination_csv
from indicast.sources.zipped_csv import read_zipped_csv


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="indicast-src-")


def test_feed_json_positions_and_types(spark, folder):
    # Made-up feed records, in shuffled field order, one quoted number and one absent field.
    a = [
        {"year_week": "2020-30", "country": "Alpha ", "weekly_count": 20.5, "population": 1000, "note": "x" * 80},
        {"country": "O'Brien Land", "population": "2000", "weekly_count": -1, "rate_14_day": None},
        {"country": "Alpha ", "year_week": "2020-30", "weekly_count": 20.5, "population": 1000, "note": "x" * 80},
    ]
    with open(os.path.join(folder, "weekly_counts_7.json"), "w") as fh:
        json.dump(a, fh)
    with open(os.path.join(folder, "weekly_counts_8.json"), "w") as fh:
        json.dump([], fh)
    rows = sorted(read_feed_files(spark, folder).collect(), key=lambda r: (r.delivery_id, r.record_pos))
    assert [(r.delivery_id, r.record_pos) for r in rows] == [(7, 0), (7, 1), (7, 2)]
    assert rows[0].weekly_count == 20.5 and rows[0].population == 1000 and len(rows[0].note) == 80
    assert rows[1].population == 2000 and rows[1].year_week is None and rows[1].country == "O'Brien Land"
    assert rows[0][2:] == rows[2][2:]


def test_vaccination_csv_by_header(spark, folder):
    text = (
        "extra,new_persons_vaccinated,location_key,date,cumulative_persons_vaccinated,new_persons_fully_vaccinated,"
        "cumulative_persons_fully_vaccinated,new_vaccine_doses_administered,cumulative_vaccine_doses_administered,more\n"
        '"a, b",5,AA_X,2021-01-01,10,,3,4,5,z\n'
        "c,,AA,2021/03/15,,,,,,\n"
        "d,1,AA,,1,1,1,1,1,\n"
    )
    with open(os.path.join(folder, "v.csv"), "w") as fh:
        fh.write(text)
    rows = read_vaccination_csv(spark, folder).collect()
    assert rows[0].asDict() == {
        "date": "2021-01-01", "location_key": "AA_X", "new_persons_vaccinated": 5, "cumulative_persons_vaccinated": 10,
        "new_persons_fully_vaccinated": None, "cumulative_persons_fully_vaccinated": 3,
        "new_vaccine_doses_administered": 4, "cumulative_vaccine_doses_administered": 5,
    }
    assert rows[1].date == "2021/03/15" and rows[2].date is None


def test_vaccination_csv_files_with_their_own_column_order(spark, folder):
    measures = [c for c in VACCINATION_CSV_COLUMNS if c not in ("date", "location_key")]
    for name, order in (("a.csv", measures), ("b c.csv", measures[::-1])):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(",".join(["date", *order, "location_key"]) + "\n")
            fh.write(",".join(["2021-01-01", *[str(measures.index(m)) for m in order], name[0].upper()]) + "\n")
    rows = read_vaccination_csv(spark, folder).collect()
    assert sorted(r.location_key for r in rows) == ["A", "B"]
    assert all([r[m] for m in measures] == list(range(6)) for r in rows)


def test_compressed_csv_has_its_own_header_too(spark, folder):
    # made-up files; the empty one has no header
    with gzip.open(os.path.join(folder, "a.csv.gz"), "wt") as packed:
        packed.write("n,k\n1,x\n")
    for name, text in (("b.csv", "k,n\ny,2\n"), ("c.csv", "")):
        with open(os.path.join(folder, name), "w") as plain:
            plain.write(text)
    assert sorted(tuple(r) for r in read_csv_by_header(spark, folder, {"k": "string", "n": "long"}).collect()) == [("x", 1), ("y", 2)]


def test_zipped_csv_keeps_text_exactly(spark, folder):
    buf = io.StringIO()
    buf.write('country,region,population,gdp_per_capita,density\n')
    buf.write('"Alpha ","NORTH   ",100,1.5,"48,0"\n')
    buf.write('\tBeta,SOUTH,,,\n')
    with zipfile.ZipFile(os.path.join(folder, "countries.zip"), "w") as zf:
        zf.writestr("countries.csv", buf.getvalue())
    cols = {"country": "string", "region": "string", "population": "long", "gdp_per_capita": "double", "density": "string"}
    rows = sorted(read_zipped_csv(spark, folder, cols).collect(), key=lambda r: r.country)
    assert rows[0].country == "\tBeta" and rows[0].population is None and rows[0].density is None
    assert rows[1].asDict() == {"country": "Alpha ", "region": "NORTH   ", "population": 100, "gdp_per_capita": 1.5,
                                "density": "48,0"}


def test_geojson_polygon_and_multipolygon(spark, folder):
    sq = [[0, 0], [1, 0], [1, 1], [0, 0]]
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"iso_a3": "AAA", "name": "A"}, "geometry": {"type": "Polygon", "coordinates": [sq]}},
        {"type": "Feature", "properties": {"iso_a3": "-99", "name": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[sq], [list(reversed(sq)), sq]]}},
    ]}
    with open(os.path.join(folder, "shapes.geojson"), "w") as fh:
        json.dump(fc, fh)
    rows = {r.iso_a3: r for r in read_geojson_shapes(spark, folder).collect()}
    assert len(rows["AAA"].geometry) == 1 and rows["AAA"].geometry[0][0][1].x == 1.0
    assert len(rows["-99"].geometry) == 2 and rows["-99"].geometry[1][0][1].y == 1.0


def test_snapshot_store_versions(spark, folder):
    store = SnapshotStore(spark, folder)
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    os.makedirs(os.path.join(folder, "t", "v=00000009-deadbeef"))
    assert store.versions("t") == [1, 2]
    assert store.read("t").count() == 5


def test_typed_table_rejects_instead_of_truncating(spark, folder):
    cols = (("code", "VARCHAR(3)", 3), ("n", "INT", None))
    df = spark.createDataFrame([("AAA", 1), ("ÄÖÜ", 2), ("AAAA", 3), ("B", 2**31), (None, None)], "code string, n long")
    stored, rejected = store_typed(spark, df, f"t_{uuid.uuid4().hex[:6]}", os.path.join(folder, "t"), cols)
    assert sorted(stored.collect(), key=lambda r: str(r.code)) == sorted(
        [("AAA", 1), ("ÄÖÜ", 2), (None, None)], key=lambda r: str(r[0]))
    assert rejected.count() == 2
