"""Inputs that the study tables seldom hold: split polygons, spaces, tiny samples, deleted records, mixed loads."""

import struct

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from limes.operators import rd, spatial as sp, topology as tp
from limes.operators.linear import OLSModel, ols
from limes.plans import indicator_job
from limes.sources import layers, sinks
from limes.sources.tables import POLYGON, SCHEMAS
from limes.streaming import yearly_deaths as yd


def square(x, y, size):
    return [[{"lon": a, "lat": b} for a, b in ((x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y))]]


@pytest.mark.parametrize("order", [1, -1])
def test_any_part_inside_counts_as_near(spark, order):
    far, deep = square(20.0, 20.0, 0.1), square(3.0, 3.0, 0.1)
    schema = f"id string, geom {POLYGON.simpleString()}"
    unit, big = spark.createDataFrame([("u", [far, deep][::order])], schema), spark.createDataFrame([("b", [square(0.0, 0.0, 6.0)])], schema)
    for a, b, want in ((unit, big, ("u", "b")), (big, unit, ("b", "u"))):
        assert [tuple(r) for r in sp.within_distance(a, "id", b, "id", 1000.0).collect()] == [want]


def test_cells_of_a_segment_stay_a_small_plan(spark):
    segment = spark.createDataFrame([(0.1, 0.2, 3.0, 4.0)], "lon1 double, lat1 double, lon2 double, lat2 double")
    plan = sp.segment_cells(segment, 0.5, 5000.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("SIN(") < 30


def test_csv_keeps_spaces(spark, tmp_path):
    rows = [("a ", " x"), ("b", None), ("c,\"d\"", "  ")]  # invented names
    frame = spark.createDataFrame(rows, "name string, kind string")
    sinks.write_csv(frame, str(tmp_path / "one"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "one"), frame.schema).collect()), key=str) == sorted(rows, key=str)
    sinks.write_by_category(frame.withColumn("c", F.lit("k")), str(tmp_path / "two"), "c")
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "two/c=k"), frame.schema).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("p", [1, 2])
def test_rd_estimates_from_the_fewest_rows(spark, p):
    xs = [0.1 * (i + 1) for i in range(p + 1)]
    frame = spark.createDataFrame([(s * x, (5.0 if s > 0 else 1.0) + 2 * s * x) for s in (1, -1) for x in xs], "x double, y double")
    r = rd.rd_estimate(frame, [rd.RDSpec("s", "y", p=p, h=1.0)], "x").first()
    assert r.estimate == pytest.approx(4.0, abs=1e-6) and r.estimate_bc is None and r.n_eff_left == p + 1


def test_ols_takes_levels_and_order_from_the_model(spark):
    # "a" never occurs among the model's rows, so "b" is the baseline; the factor repeats z, which stands first.
    rows = [("a", 9.0, 1.0, 0)] + [(g, float(i), float(g == "c"), 1) for i, g in enumerate("bcbcbbcc")]
    frame = spark.createDataFrame(rows, "g string, y double, z double, used int")
    got = {r.term: r.estimate for r in ols(frame, [OLSModel("m", "y", ("z", "g"), ("g",), where="used = 1")]).collect()}
    assert set(got) == {"(Intercept)", "z", "gc"} and got["gc"] is None and got["z"] is not None


def test_clean_deaths_leave_an_empty_quarantine(spark, root0001, tmp_path):
    deaths = spark.createDataFrame([(2019, "AA", "110000001", "X954", 1, "M", "20-29", "h", None)], SCHEMAS["death_counts"])
    assert indicator_job.split_death_records(deaths, str(tmp_path / "out")).count() == 0


def test_death_records_are_split_without_a_sort(spark, tmp_path, monkeypatch):
    # A write into folders by value sorts each task's rows, in memory.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("rows are sorted by folder"))
    rows = [(2019, "AA", unit, "X954", n, "M", "20-29", "h", None) for unit in ("110000001", None) for n in (1, -1, None)]
    deaths, out = spark.createDataFrame(rows, SCHEMAS["death_counts"]), str(tmp_path / "out")
    bad = indicator_job.split_death_records(deaths, out).collect()
    assert sorted(r.reason for r in bad) == ["negative_count", "null_count"] + ["null_unit"] * 3
    assert [tuple(r)[:9] for r in spark.read.parquet(f"{out}/quality=clean").collect()] == rows[:1]


def test_loads_and_streams_in_any_order(spark, tmp_path):
    row = lambda n: spark.createDataFrame([(2019, "AA", "110000001", "X954", n, "M", "20-29", "h", None)], SCHEMAS["death_counts"])
    table, source, check = (str(tmp_path / x) for x in ("table", "source", "check"))
    yd.save_initial(spark, table, row(5), "first")
    total = 5
    for n, load in ((3, None), (7, "second"), (2, None)):
        if load:
            yd.merge_load(spark, table, row(n), load)
        else:
            row(n).write.mode("append").parquet(source)
            yd.maintain_violent_deaths(spark, source, table, check).awaitTermination()
        total += n
        assert [r.mortes_violentas for r in yd.read_table(spark, table).collect()] == [total]


def test_stream_state_does_not_grow_with_shuffle_partitions(spark, tmp_path):
    source, table, check = (str(tmp_path / x) for x in ("source", "table", "check"))
    rows = [(year, "AA", f"11000000{unit}", "X954", 1, "M", "20-29", "h", None) for year in range(2010, 2020) for unit in range(10)]
    setting, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(setting, "30")
    try:
        for _ in range(2):
            spark.createDataFrame(rows, SCHEMAS["death_counts"]).coalesce(1).write.mode("append").parquet(source)
            yd.maintain_violent_deaths(spark, source, table, check).awaitTermination()
            assert spark.conf.get(setting) == "30"
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.mortes_violentas for r in yd.read_table(spark, table).collect()) == [2] * 100
    assert len([p for p in (tmp_path / "check/state/0").iterdir() if p.name.isdigit()]) < 30


def test_neighbours_keep_the_same_shared_vertices(spark):
    # Two made-up units share a border with shallow bends; one ring has few other vertices.
    bends = [(1.0, 0.1 * i) if i % 2 else (1.001 + 0.0001 * i, 0.1 * i) for i in range(11)]
    left = [(0.0, 0.0), *bends, (0.0, 1.0), (0.0, 0.0)]
    right = [(2.0, 0.0), (2.0, 0.5), (2.0, 1.0), *bends[::-1], (2.0, 0.0)]
    ring = lambda pts: [[[{"lon": x, "lat": y} for x, y in pts]]]
    units = spark.createDataFrame([("l", ring(left)), ("r", ring(right))], f"id string, geom {POLYGON.simpleString()}")
    kept = {r.id: {(p.lon, p.lat) for p in r.geom[0][0]} for r in tp.simplify_coverage(units, "id", keep=0.1).collect()}
    assert kept["l"] & set(bends) == kept["r"] & set(bends)


def test_deleted_records_and_late_holes():
    header = struct.pack("<4xIHH20x", 2, 65, 4) + b"NAME".ljust(16, b"\0") + b"\x03".ljust(16, b"\0") + b"\r"
    assert layers.dbf_records(header + b"*old" + b" new") == [None, ["new"]]
    clockwise = lambda x, n: [(x, 0), (x, n), (x + n, n), (x + n, 0), (x, 0)]
    rings = [clockwise(0.0, 9.0), clockwise(20.0, 9.0), [(2.0, 2.0), (3.0, 2.0), (3.0, 3.0), (2.0, 2.0)]]
    points = [p for r in rings for p in r]
    body = struct.pack("<i32xii3i", 5, 3, len(points), 0, 5, 10) + b"".join(struct.pack("<dd", *p) for p in points)
    parts = layers.shp_polygons(b"\0" * 100 + struct.pack(">ii", 1, len(body) // 2) + body)[0]
    assert [len(p) for p in parts] == [2, 1]


def test_declared_reference_systems():
    geographic = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]]]'
    assert layers.declared_crs(geographic) == "EPSG:4326"
    assert layers.declared_crs(f'PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",{geographic}]') == "EPSG:3857"
    assert layers.declared_crs('PROJCS["zone 22S",GEOGCS["x",AUTHORITY["EPSG","4674"]],AUTHORITY["EPSG","31982"]]') == "EPSG:31982"
    assert layers.declared_crs('PROJCS["a local grid",GEOGCS["x",AUTHORITY["EPSG","4674"]]]') == "a local grid"
    assert layers.declared_crs(None) is None and layers.declared_crs("") is None
