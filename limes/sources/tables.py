"""Explicit schemas for the study tables and a typed Parquet scan.

Every table is read with its declared schema instead of an inferred one, so a
changed file fails loudly at the scan and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(RING))

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "death_counts": _struct(
        ("ano", I), ("sigla_uf", S), ("id_municipio", S), ("causa_basica", S),
        ("numero_obitos", L), ("sexo", S), ("faixa_etaria", S), ("local_ocorrencia", S),
        ("carregado_em", T.TimestampType()),
    ),
    "security_events": _struct(
        ("uf", S), ("municipio", S), ("evento", S), ("data_referencia", T.DateType()),
        ("agente", S), ("arma", S), ("faixa_etaria", S), ("feminino", D), ("masculino", D),
        ("nao_informado", D), ("total_vitimas", D), ("total", D), ("abrangencia", S),
        ("formulario", S), ("total_peso", D),
    ),
    "unit_directory": _struct(("id_municipio", S), ("id_municipio_6", S), ("nome", S), ("sigla_uf", S)),
    "state_directory": _struct(("sigla", S), ("nome", S)),
    "cause_directory": _struct(
        ("subcategoria", S), ("descricao_subcategoria", S), ("descricao_categoria", S),
        ("descricao_capitulo", S),
    ),
    "population_counts": _struct(("ano", I), ("sigla_uf", S), ("id_municipio", S), ("populacao", L)),
    "unit_covariates": _struct(
        ("municipio", S), ("taxa_de_analfabetismo", D), ("taxa_de_desemprego_16a_e_mais", D),
        ("gini", D), ("pib_per_capita", D), ("pct_populacao_com_renda_menor_1_4_sm", D),
        ("taxa_de_trabalho_infantil", D), ("porcentagem_homens_jovens", S),
        *[(f"valor_{y}", D) for y in range(2010, 2020)],
    ),
    "unit_shapes": _struct(
        ("code_muni", L), ("name_muni", S), ("code_state", L), ("abbrev_state", S),
        ("name_state", S), ("code_region", L), ("name_region", S), ("year", I), ("geom", POLYGON),
    ),
    "unit_seats": _struct(
        ("code_muni", L), ("name_muni", S), ("code_state", L), ("abbrev_state", S),
        ("code_region", L), ("name_region", S), ("year", I), ("geom", POINT),
    ),
    "strip_units": _struct(
        ("cd_mun", S), ("nm_mun", S), ("cd_uf", S), ("nm_uf", S), ("sigla_uf", S),
        ("nm_regiao", S), ("cid_gemea", S), ("area_tot", D), ("area_int", D), ("porc_int", D),
        ("geom", POLYGON),
    ),
    "strip_states": _struct(
        ("cd_uf", S), ("nm_uf", S), ("sigla_uf", S), ("nm_regiao", S), ("area_km2", D),
        ("area_int", D), ("porc_int", D), ("geom", POLYGON),
    ),
    "country_shapes": _struct(("country", S), ("geom", POLYGON)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one study table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_vintage(spark: SparkSession, root: str, name: str, year: int) -> DataFrame:
    """One vintage of a feature table (``unit_shapes``, ``unit_seats``): the
    rows of ``year``; the filter reaches the Parquet reader, and a table
    written partitioned by ``year`` reads only that folder."""
    from pyspark.sql import functions as F

    return read_table(spark, root, name).filter(F.col("year") == F.lit(year))


def table_stamps(spark: SparkSession, root: str) -> tuple:
    """Name, size and time of every file of the study tables under ``root``:
    equal stamps mean that results made from them still hold."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    store, out = folder.getFileSystem(spark._jsc.hadoopConfiguration()), []
    for table in store.listStatus(folder):
        if table.getPath().getName().removesuffix(".parquet") in SCHEMAS:
            files = store.listFiles(table.getPath(), True)
            while files.hasNext():
                f = files.next()
                out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


class Tables:
    """Lazy accessor: ``Tables(spark, root).death_counts`` scans that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
