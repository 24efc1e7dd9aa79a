import math

import pytest
from pyspark.sql import functions as F

from limes.operators.relational import natural_left_join
from limes.operators.spatial import to_wgs84
from limes.sources.tables import read_vintage


def test_natural_left_join_matches_missing_keys(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("c", "y", 3)], "k string, s string, v int")
    right = spark.createDataFrame([("a", None, 10.0), ("b", "x", 20.0), ("b", "x", 21.0)], "k string, s string, w double")
    got = sorted(tuple(r) for r in natural_left_join(left, right).collect())
    assert got == [("a", None, 1, 10.0), ("b", "x", 2, 20.0), ("b", "x", 2, 21.0), ("c", "y", 3, None)]


def test_web_mercator_to_wgs84_and_rejection(spark):
    r = 6378137.0
    lon, lat = -54.5, -25.25
    x = math.radians(lon) * r
    y = r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    pts = spark.createDataFrame([((x, y),)], "geom struct<lon:double,lat:double>")
    p = to_wgs84(pts, "EPSG:3857").collect()[0].geom
    assert (p.lon, p.lat) == pytest.approx((lon, lat), abs=1e-9)
    polys = spark.createDataFrame([([[[(x, y), (x, y)]]],)], "geom array<array<array<struct<lon:double,lat:double>>>>")
    q = to_wgs84(polys, "EPSG:3857").collect()[0].geom[0][0][1]
    assert (q.lon, q.lat) == pytest.approx((lon, lat), abs=1e-9)
    assert to_wgs84(pts, "EPSG:4674") is pts
    with pytest.raises(ValueError):
        to_wgs84(pts, "EPSG:31982")


def test_vintage_filter_reaches_the_scan(spark, root001):
    df = read_vintage(spark, root001, "unit_seats", 2010)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2010)" in plan
    assert df.count() == spark.read.parquet(f"{root001}/unit_seats.parquet").filter(F.col("year") == 2010).count()
