"""The spatial design job: sample, groups, arcs, neighbour flags, border
distances, the RD cutoff line and exposure labels, from polygon and point
tables.

Intermediate results that several later steps read (the sample, the lines,
the distances) are checkpointed to the shared checkpoint folder, which cuts
their lineage and keeps them when an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import design as dz
from limes.operators import spatial as sp
from limes.operators.buffer_share import share_within
from limes.session import checkpoint_dir
from limes.sources.sinks import run_folder
from limes.sources.tables import table_stamps, Tables

STRIP_DISTANCE_M = 150000.0
COUNTRY_DISTANCE_M = 5000.0
CUTOFF_TOLERANCE_M = 1.0


def _unit_id(col: str = "code_muni"):
    return F.col(col).cast("long").cast("string")


class SpatialDesign:
    """Lazily built stages of the spatial design over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)
        checkpoint_dir(spark)

    @cached_property
    def units(self) -> DataFrame:
        return self.t.unit_shapes.withColumn("id_municipio", _unit_id())

    @cached_property
    def treated_ids(self) -> DataFrame:
        return self.t.strip_units.select(F.col("cd_mun").alias("id_municipio")).distinct()

    @cached_property
    def unit_edges(self) -> DataFrame:
        return sp.boundary_edges(self.units, ["id_municipio"])

    @cached_property
    def sample(self) -> DataFrame:
        """Units within 150 km of the border strip, with group and arc."""
        strip = self.t.strip_states.withColumn("_rid", F.xxhash64("cd_uf", "sigla_uf", "geom"))
        near = sp.within_distance(self.units.select("id_municipio", "geom"), "id_municipio",
                                  strip.select("_rid", "geom"), "_rid", STRIP_DISTANCE_M)
        ids = near.select(F.col("id").alias("id_municipio")).distinct()
        marked = self.units.join(ids, "id_municipio", "left_semi").join(
            self.treated_ids.withColumn("_t", F.lit(True)), "id_municipio", "left")
        out = marked.select("id_municipio", F.col("abbrev_state").alias("sigla_uf"),
                            dz.group_of(F.col("_t").isNotNull()).alias("groups"),
                            dz.arc_of(F.col("abbrev_state")).alias("arcos"))
        return out.checkpoint(eager=True)

    @cached_property
    def neighbour_flags(self) -> DataFrame:
        """0/1 column per neighbouring country within 5 km of each sampled unit."""
        countries = self.t.country_shapes.withColumn("_rid", F.xxhash64("country", "geom"))
        polys = self.units.join(self.sample.select("id_municipio"), "id_municipio", "left_semi")
        pairs = sp.within_distance(polys.select("id_municipio", "geom"), "id_municipio",
                                   countries.select("_rid", "geom"), "_rid", COUNTRY_DISTANCE_M)
        named = pairs.join(countries.select("_rid", "country"), pairs["rid"] == countries["_rid"]) \
            .select(F.col("id").alias("id_municipio"), F.regexp_replace("country", " ", "_").alias("_c")).distinct()
        wide = named.groupBy("id_municipio").pivot("_c", dz.COUNTRY_FLAGS).agg(F.count(F.lit(1)))
        out = self.sample.select("id_municipio").join(wide, "id_municipio", "left")
        return out.select("id_municipio", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                                            for c in dz.COUNTRY_FLAGS]).checkpoint(eager=True)

    @cached_property
    def land_border(self) -> DataFrame:
        """Segments shared exactly by a unit and a neighbouring country, per country."""
        ce = sp.merge_lines(sp.boundary_edges(self.t.country_shapes, ["country"]), ["country"])
        ue = sp.merge_lines(self.unit_edges, [])
        shared = ce.join(ue, sp.SEGMENT, "left_semi")
        return sp.segment_length_m(shared).select("country", *sp.SEGMENT, "length_m").checkpoint(eager=True)

    @cached_property
    def cutoff_line(self) -> DataFrame:
        """Outline of the untreated units of the design states, where it lies within 1 m of the treated region's."""
        e = self.unit_edges.join(self.treated_ids.withColumn("_t", F.lit(True)), "id_municipio", "left") \
            .join(self.units.select("id_municipio", "abbrev_state"), "id_municipio")
        treated = sp.dissolve(e.filter(F.col("_t").isNotNull()))
        control = sp.dissolve(e.filter(F.col("_t").isNull() & F.col("abbrev_state").isin(dz.DESIGN_STATES)))
        return sp.parts_along(control, treated, CUTOFF_TOLERANCE_M).checkpoint(eager=True)

    @cached_property
    def seats(self) -> DataFrame:
        """Seat points of sampled units: ``id, lon, lat``."""
        s = self.t.unit_seats.select(_unit_id().alias("id"), F.col("geom.lon").alias("lon"),
                                     F.col("geom.lat").alias("lat"))
        return s.join(self.sample.select(F.col("id_municipio").alias("id")), "id", "left_semi")

    @cached_property
    def border_distance(self) -> DataFrame:
        d = sp.nearest_segment_distance(self.seats, self.land_border)
        s = self.seats.join(d, "id", "left")
        return s.select(F.col("id").alias("id_municipio"), F.col("lat").alias("latitude"),
                        F.col("lon").alias("longitude"),
                        F.col("distance_m").alias("distancia_fronteira_terrestre")).checkpoint(eager=True)

    @cached_property
    def cutoff_distance(self) -> DataFrame:
        d = sp.nearest_segment_distance(self.seats, self.cutoff_line)
        s = self.seats.join(d, "id", "left").join(self.sample, F.col("id") == F.col("id_municipio"))
        return s.select("id_municipio", "groups",
                        dz.signed_distance(F.col("distance_m"), F.col("groups")).alias("distancia_fronteira_interior")
                        ).checkpoint(eager=True)

    @cached_property
    def labels(self) -> DataFrame:
        base = self.sample.join(self.neighbour_flags, "id_municipio", "left") \
            .join(self.border_distance.select("id_municipio", "distancia_fronteira_terrestre",
                                              F.lit(True).alias("_seat")), "id_municipio", "left")
        base = base.withColumn("_seat", F.coalesce("_seat", F.lit(False)))
        out = dz.exposure_flags(base, "_seat", dz.COUNTRY_FLAGS, "distancia_fronteira_terrestre")
        return out.select("id_municipio", "m_ff", "m_fronteira", "m_sedeff", "label")

    @cached_property
    def design(self) -> DataFrame:
        """The full design table, polygons included."""
        strip = self.t.strip_units.select(
            F.col("cd_mun").alias("id_municipio"), F.col("area_tot").alias("area_municipio"),
            F.col("area_int").alias("area_integrada"), F.col("porc_int").alias("porcentagem_integrada"),
            F.col("cid_gemea").isNotNull().alias("gemea"))
        ident = self.units.select("id_municipio", F.col("name_muni").alias("nome"),
                                  _unit_id("code_state").alias("id_uf"), F.col("name_state").alias("nome_uf"),
                                  _unit_id("code_region").alias("id_regiao"),
                                  F.col("name_region").alias("nome_regiao"), "geom")
        d = (self.sample.join(ident, "id_municipio", "left")
             .join(strip, "id_municipio", "left")
             .join(self.neighbour_flags, "id_municipio", "left")
             .join(self.border_distance, "id_municipio", "left")
             .join(self.cutoff_distance.drop("groups"), "id_municipio", "left")
             .join(self.labels, "id_municipio", "left"))
        treated = F.col("groups") == dz.TREATMENT
        d = d.withColumns({c: F.when(treated, F.col(c)) for c in
                           ["area_municipio", "area_integrada", "porcentagem_integrada", "gemea"]})
        return d.select("id_municipio", "nome", "id_uf", "nome_uf", "sigla_uf", "id_regiao", "nome_regiao",
                        "groups", "arcos", "area_municipio", "area_integrada", "porcentagem_integrada", "gemea",
                        *dz.COUNTRY_FLAGS, "latitude", "longitude", "distancia_fronteira_terrestre",
                        "distancia_fronteira_interior", "m_ff", "m_fronteira", "m_sedeff", "label", "geom")

    def write(self, out: str) -> DataFrame:
        """Write the design table (with polygons), the land border and the cutoff line as Parquet."""
        self.design.write.mode("overwrite").parquet(f"{out}/design")
        self.land_border.write.mode("overwrite").parquet(f"{out}/land_border")
        self.cutoff_line.write.mode("overwrite").parquet(f"{out}/cutoff_line")
        return self.spark.read.parquet(f"{out}/design")


_DESIGNS: dict[tuple, SpatialDesign] = {}


def design_for(spark: SparkSession, root: str) -> SpatialDesign:
    """The design stages of ``root`` for this application, built once: later
    jobs of the same run reuse the checkpointed stages instead of redoing the
    spatial joins. Stages made from files that have changed since are not reused."""
    key = (spark.sparkContext.applicationId, table_stamps(spark, root))
    if key not in _DESIGNS:
        _DESIGNS[key] = SpatialDesign(spark, root)
    return _DESIGNS[key]


def forget_designs() -> None:
    """Drop the reused design stages, so the next job rebuilds them."""
    _DESIGNS.clear()


DESIGN_COLUMNS = ["id_municipio", "nome", "sigla_uf", "groups", "arcos", "area_municipio", "area_integrada",
                  "porcentagem_integrada", "gemea", "latitude", "longitude", "distancia_fronteira_terrestre",
                  "distancia_fronteira_interior", "m_ff", "m_fronteira", "m_sedeff", "label"]


# --------------------------------------------------------------- the queries
def unit_boundary_edges(spark: SparkSession, root: str) -> DataFrame:
    """Unit polygons exploded into boundary segments."""
    return sp.boundary_edges(Tables(spark, root).unit_shapes, ["code_muni"])


def dissolve_treated_region(spark: SparkSession, root: str) -> DataFrame:
    """Outline of the union of the treated units."""
    return sp.dissolve(sp.boundary_edges(Tables(spark, root).strip_units, ["cd_mun"]))


def land_border_line(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).land_border


def strip_share_from_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's share of area within 150 km of the land border, beside the official figure.

    Checks the treatment list: listed units should reach into the strip, others not.
    """
    design = design_for(spark, root)
    shares = share_within(design.units, "id_municipio", design.land_border, STRIP_DISTANCE_M)
    official = design.t.strip_units.groupBy(F.col("cd_mun").alias("id_municipio")).agg(F.max("porc_int").alias("official_pct"))
    return (
        design.units.select("id_municipio").join(shares.withColumnRenamed("id", "id_municipio"), "id_municipio")
        .join(official.withColumn("_listed", F.lit(True)), "id_municipio", "left")
        .select("id_municipio", (100 * F.col("share")).alias("share_pct"), F.col("_listed").isNotNull().alias("listed"), "official_pct")
    )


def study_sample(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).sample


def neighbour_country_flags(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).neighbour_flags


def seat_distance_to_land_border(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).border_distance


def rd_cutoff_line(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).cutoff_line


def signed_distance_to_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).cutoff_distance


def exposure_labels(spark: SparkSession, root: str) -> DataFrame:
    return design_for(spark, root).labels


def build_spatial_design(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the spatial design job and return the saved design table's columns."""
    saved = design_for(spark, root).write(out or run_folder(spark, "spatial-design"))
    return saved.select(*DESIGN_COLUMNS)


def units_without_seat(spark: SparkSession, root: str) -> DataFrame:
    """Sampled units with no seat point, kept by a right join from the seats."""
    s = design_for(spark, root)
    seats = s.t.unit_seats.select(_unit_id().alias("_seat_id")).distinct()
    j = seats.join(s.sample, seats["_seat_id"] == s.sample["id_municipio"], "right")
    return j.filter(F.col("_seat_id").isNull()).select("id_municipio", "groups")


def strip_state_area_ranking(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by strip area, each state's pieces summed into one row.

    The window runs over the per-state aggregate, at most one row per state.
    """
    from pyspark.sql import Window

    agg = Tables(spark, root).strip_states.groupBy("sigla_uf").agg(F.sum("area_int").alias("area_int"))
    w = Window.orderBy(F.desc("area_int"))
    return agg.withColumn("rank", F.rank().over(w).cast("int")).orderBy(F.desc("area_int"), "sigla_uf")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the edge-table queries above return; the tests compare each with it.
def _edges_sql(table: str, id_expr: str, geom: str = "geom") -> str:
    """Every edge of every ring of every part, 0-based positions, zero-length edges dropped."""
    return f"""
    (WITH parts AS (
        SELECT {id_expr} AS id, generate_subscripts({geom}, 1) - 1 AS part, unnest({geom}) AS rings FROM {table}),
    rings AS (
        SELECT id, part, generate_subscripts(rings, 1) - 1 AS ring, unnest(rings) AS v FROM parts),
    pairs AS (
        SELECT id, part, ring, unnest(range(len(v))) AS seq, v FROM rings WHERE len(v) >= 2)
    SELECT id, part, ring, seq, v[seq + 1].lon AS lon1, v[seq + 1].lat AS lat1,
           v[(seq + 1) % len(v) + 1].lon AS lon2, v[(seq + 1) % len(v) + 1].lat AS lat2
    FROM pairs
    WHERE NOT (v[seq + 1].lon = v[(seq + 1) % len(v) + 1].lon AND v[seq + 1].lat = v[(seq + 1) % len(v) + 1].lat))
    """


def _undirected_sql(edges: str) -> str:
    swap = "(lon1 > lon2 OR (lon1 = lon2 AND lat1 > lat2))"
    return f"""
    (SELECT *, CASE WHEN {swap} THEN lon2 ELSE lon1 END AS ulon1, CASE WHEN {swap} THEN lat2 ELSE lat1 END AS ulat1,
            CASE WHEN {swap} THEN lon1 ELSE lon2 END AS ulon2, CASE WHEN {swap} THEN lat1 ELSE lat2 END AS ulat2
     FROM {edges})
    """


UNIT_BOUNDARY_EDGES_SQL = f"""
SELECT CAST(id AS BIGINT) AS code_muni, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(seq AS INTEGER) AS seq, lon1, lat1, lon2, lat2
FROM {_edges_sql("unit_shapes", "code_muni")}
"""

DISSOLVED_TREATED_REGION_SQL = f"""
SELECT ulon1 AS lon1, ulat1 AS lat1, ulon2 AS lon2, ulat2 AS lat2
FROM {_undirected_sql(_edges_sql("strip_units", "cd_mun"))}
GROUP BY ulon1, ulat1, ulon2, ulat2 HAVING count(*) = 1
"""

_HAVERSINE = ("2 * 6371010.0 * asin(sqrt(least(1.0, pow(sin((radians(lat2) - radians(lat1)) / 2), 2) "
              "+ cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))")

LAND_BORDER_LINE_SQL = f"""
WITH c AS (SELECT DISTINCT id AS country, ulon1 AS lon1, ulat1 AS lat1, ulon2 AS lon2, ulat2 AS lat2
           FROM {_undirected_sql(_edges_sql("country_shapes", "country"))}),
u AS (SELECT DISTINCT ulon1 AS lon1, ulat1 AS lat1, ulon2 AS lon2, ulat2 AS lat2
      FROM {_undirected_sql(_edges_sql("unit_shapes", "code_muni"))})
SELECT country, lon1, lat1, lon2, lat2, {_HAVERSINE} AS length_m
FROM c SEMI JOIN u USING (lon1, lat1, lon2, lat2)
"""

_DESIGN_STATES_SQL = ", ".join(f"'{s}'" for s in dz.DESIGN_STATES)

RD_CUTOFF_LINE_SQL = f"""
WITH e AS (SELECT * FROM {_undirected_sql(_edges_sql("unit_shapes", "code_muni"))}),
s AS (SELECT code_muni, abbrev_state, CAST(code_muni AS VARCHAR) IN (SELECT cd_mun FROM strip_units) AS treated
      FROM unit_shapes),
t AS (SELECT ulon1, ulat1, ulon2, ulat2 FROM e JOIN s ON e.id = s.code_muni WHERE treated
      GROUP BY ALL HAVING count(*) = 1),
c AS (SELECT ulon1, ulat1, ulon2, ulat2 FROM e JOIN s ON e.id = s.code_muni
      WHERE NOT treated AND abbrev_state IN ({_DESIGN_STATES_SQL})
      GROUP BY ALL HAVING count(*) = 1)
SELECT ulon1 AS lon1, ulat1 AS lat1, ulon2 AS lon2, ulat2 AS lat2 FROM c SEMI JOIN t USING (ulon1, ulat1, ulon2, ulat2)
"""

STRIP_STATE_AREA_RANKING_SQL = """
SELECT sigla_uf, sum(area_int) AS area_int, CAST(rank() OVER (ORDER BY sum(area_int) DESC) AS INTEGER) AS rank
FROM strip_states GROUP BY sigla_uf
"""
