"""The indicator job and its stages: events, deaths, directory, population and
covariates into one per-unit table of rates per 100,000 inhabitants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.functions.codes import VIOLENT_CAUSE_PREFIXES
from limes.operators import indicators as ind
from limes.operators.panel import lagged_panel_fits
from limes.operators.relational import natural_left_join
from limes.operators.undetermined import hidden_homicides
from limes.sources.sinks import read_csv, run_folder, write_by_category, write_csv
from limes.sources.tables import SCHEMAS, Tables

STUDY_YEAR = 2019


def violent_deaths_by_unit(spark: SparkSession, root: str, year: int = STUDY_YEAR) -> DataFrame:
    """Violent deaths per unit of residence in one year."""
    return ind.violent_deaths(Tables(spark, root).death_counts, year=year)


def violent_deaths_by_unit_year(spark: SparkSession, root: str) -> DataFrame:
    """Violent deaths per unit and year over all years."""
    return ind.violent_deaths(Tables(spark, root).death_counts, by_year=True).select(
        "id_municipio", "ano", "mortes_violentas")


def reconcile_homicide_sources(spark: SparkSession, root: str) -> DataFrame:
    """Homicide victims reported by police beside assault deaths recorded by
    health services, per unit and year, with their difference."""
    t = Tables(spark, root)
    return ind.reconciled_homicides(t.security_events, t.death_counts, t.unit_directory)


def estimate_hidden_homicides(spark: SparkSession, root: str) -> DataFrame:
    """Homicides per unit and year with those estimated among deaths of undetermined intent."""
    return hidden_homicides(Tables(spark, root).death_counts)


# Monthly seizures of a state: event and the measure that is summed.
SEIZURES = {"cocaine": ("Cocaine seizure", "total_peso"), "cannabis": ("Cannabis seizure", "total_peso"),
            "firearms": ("Firearm seized", "total")}


def seizures_and_homicides(spark: SparkSession, root: str, reach: int = 3) -> DataFrame:
    """Whether a state's homicide rate moves with its drug and gun seizures of
    up to ``reach`` months before; months after serve as a placebo."""
    t, c = Tables(spark, root), F.col
    month = F.trunc("data_referencia", "month")
    sums = {"homicides": ("Intentional homicide", "total_vitimas")} | SEIZURES
    monthly = t.security_events.groupBy("uf", month.alias("month")).agg(
        *[F.coalesce(F.sum(F.when(c("evento") == event, c(measure))), F.lit(0.0)).alias(k) for k, (event, measure) in sums.items()])
    first, last = t.security_events.agg(F.min(month), F.max(month)).first()
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))) if first else F.lit(None).cast("date")
    people = t.population_counts.distinct().groupBy(c("sigla_uf").alias("uf"), c("ano").alias("year")).agg(F.sum("populacao").alias("people"))
    panel = monthly.select("uf").distinct().withColumn("month", months).join(monthly, ["uf", "month"], "left").fillna(0.0) \
        .withColumn("year", F.year("month")).join(people, ["uf", "year"], "left")
    panel = panel.select("uf", (c("year") * 12 + F.month("month")).alias("period"), ind.per_capita(c("homicides"), c("people")).alias("y"),
                         *[F.log1p(k).alias(k) for k in SEIZURES])
    return lagged_panel_fits(panel, "uf", "period", "y", list(SEIZURES), range(-reach, reach + 1))


def join_covariates_on_shared_columns(spark: SparkSession, root: str) -> DataFrame:
    """Municipal indicators joined to the covariate sheet on unit code and name,
    the columns that the two tables share; both take their names from the directory."""
    t = Tables(spark, root)
    units = t.unit_directory.select("id_municipio", "id_municipio_6", "nome").distinct()
    named = ind.resolve_names(ind.municipal_indicators(t.security_events), t.unit_directory).drop("nome") \
        .join(units.drop("id_municipio_6"), "id_municipio", "left")
    sheet = ind.parse_covariate_sheet(t.unit_covariates).drop("nome") \
        .join(units, "id_municipio_6", "left").drop("id_municipio_6")
    keys = ["id_municipio", "nome"]
    return natural_left_join(named.select(*keys, *[c for c in named.columns if c not in keys]), sheet)


def death_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Death rows with state, unit and cause names, as the warehouse export had them."""
    t = Tables(spark, root)
    return ind.death_star_join(t.death_counts, t.state_directory, t.unit_directory, t.cause_directory)


def split_death_records(deaths: DataFrame, out: str) -> DataFrame:
    """Write usable rows to ``out/quality=clean`` and unusable ones to
    ``out/quality=quarantine``; return the quarantined rows.

    Each folder is written by itself: one write into both would first sort
    all rows of a task by folder, in memory."""
    tagged = deaths.withColumn("reason", ind.death_record_reason(deaths))
    for quality, rows in (("clean", "reason IS NULL"), ("quarantine", "reason IS NOT NULL")):
        tagged.filter(rows).write.mode("overwrite").parquet(f"{out}/quality={quality}")
    text = [T.StructField(name, T.StringType()) for name in ("reason", "quality")]
    schema = T.StructType(list(SCHEMAS["death_counts"].fields) + text)
    # The parent folder is there even when no row is quarantined; the filter reads one partition.
    return deaths.sparkSession.read.schema(schema).parquet(out).filter("quality = 'quarantine'").drop("quality")


def quarantine_death_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate death records; bad rows (with the first failing reason) go to quarantine."""
    out = out or run_folder(spark, "death-records")
    bad = split_death_records(Tables(spark, root).death_counts, out)
    return bad.select("ano", "id_municipio", "causa_basica", "numero_obitos", "reason")


def municipal_event_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported unit name with the eight municipal indicators."""
    return ind.municipal_indicators(Tables(spark, root).security_events)


def state_event_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The state-level indicator table, saved as CSV and read back."""
    out = out or run_folder(spark, "state-indicators")
    table = ind.state_indicators(Tables(spark, root).security_events)
    write_csv(table, out)
    schema = T.StructType([T.StructField("sigla_uf", T.StringType()), T.StructField("nome", T.StringType())]
                          + [T.StructField(n, T.DoubleType()) for n, _, _ in ind.STATE_INDICATORS])
    return read_csv(spark, out, schema)


def resolve_unit_names(spark: SparkSession, root: str) -> DataFrame:
    """Municipal indicator rows with the unit code resolved from the directory."""
    t = Tables(spark, root)
    return ind.resolve_names(ind.municipal_indicators(t.security_events), t.unit_directory)


def parse_covariate_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The covariate sheet with code and name split and columns typed."""
    return ind.parse_covariate_sheet(Tables(spark, root).unit_covariates)


def rates_per_100k(spark: SparkSession, root: str, year: int = STUDY_YEAR) -> DataFrame:
    """Violent deaths of ``year`` per 100,000 inhabitants of the same year."""
    t = Tables(spark, root)
    counts = ind.violent_deaths(t.death_counts, year=year)
    return ind.rates_per_100k(counts, t.population_counts, year, ["mortes_violentas"]).select(
        "id_municipio", "populacao", "mortes_violentas")


def municipal_table(spark: SparkSession, root: str, year: int = STUDY_YEAR) -> DataFrame:
    """The per-unit table of rates, covariates and yearly homicide rates (not saved)."""
    t = Tables(spark, root)
    named = ind.resolve_names(ind.municipal_indicators(t.security_events), t.unit_directory)
    deaths = ind.violent_deaths(t.death_counts, year=year)
    covs = ind.parse_covariate_sheet(t.unit_covariates)
    return ind.municipal_table(named, t.population_counts, deaths, covs, year)


def build_municipal_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the indicator job: write the municipal table as Parquet (a rerun
    overwrites it whole) and return the saved table."""
    out = out or run_folder(spark, "municipal")
    municipal_table(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


EVENT_CSV_SCHEMA = SCHEMAS["security_events"]


def split_events_by_category(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the event sheet as one CSV folder per category, then count what
    reading the folders back returns, per category."""
    out = out or run_folder(spark, "events-by-category")
    write_by_category(Tables(spark, root).security_events, out, "evento")
    back = read_csv(spark, out, EVENT_CSV_SCHEMA)
    return back.groupBy("evento").agg(F.count(F.lit(1)).alias("n"))


def event_category_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event categories with their scope and row counts."""
    ev = Tables(spark, root).security_events
    return ev.groupBy("evento", "abrangencia").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the queries above return; the tests compare each query with it.
_VIOLENT = "substr(causa_basica, 1, 3) IN ({})".format(
    ", ".join(f"'{code}'" for code in VIOLENT_CAUSE_PREFIXES))

VIOLENT_DEATHS_BY_UNIT_SQL = f"""
SELECT id_municipio, CAST(coalesce(sum(numero_obitos), 0) AS BIGINT) AS mortes_violentas
FROM death_counts
WHERE id_municipio IS NOT NULL AND ano = 2019 AND {_VIOLENT}
GROUP BY id_municipio
"""

VIOLENT_DEATHS_BY_UNIT_YEAR_SQL = f"""
SELECT id_municipio, ano, CAST(coalesce(sum(numero_obitos), 0) AS BIGINT) AS mortes_violentas
FROM death_counts
WHERE id_municipio IS NOT NULL AND {_VIOLENT}
GROUP BY id_municipio, ano
"""

DEATH_STAR_JOIN_SQL = """
SELECT d.ano, d.sigla_uf, d.id_municipio, d.causa_basica, d.numero_obitos,
       s.nome AS nome_uf, u.nome AS nome_municipio, c.descricao_categoria, c.descricao_capitulo
FROM death_counts d
LEFT JOIN (SELECT DISTINCT sigla, nome FROM state_directory) s ON d.sigla_uf = s.sigla
LEFT JOIN (SELECT DISTINCT id_municipio, nome FROM unit_directory) u ON d.id_municipio = u.id_municipio
LEFT JOIN (SELECT DISTINCT subcategoria, descricao_categoria, descricao_capitulo FROM cause_directory) c
  ON d.causa_basica = c.subcategoria
"""

QUARANTINED_DEATH_RECORDS_SQL = """
SELECT ano, id_municipio, causa_basica, numero_obitos,
       CASE WHEN id_municipio IS NULL THEN 'null_unit'
            WHEN causa_basica IS NULL THEN 'null_cause'
            WHEN numero_obitos IS NULL THEN 'null_count'
            ELSE 'negative_count' END AS reason
FROM death_counts
WHERE id_municipio IS NULL OR causa_basica IS NULL OR numero_obitos IS NULL OR numero_obitos < 0
"""

MUNICIPAL_EVENT_INDICATORS_SQL = """
SELECT uf AS sigla_uf, municipio AS nome,
  sum(CASE WHEN evento = 'Femicide' THEN coalesce(total_vitimas, 0) END) AS feminicidio,
  sum(CASE WHEN evento = 'Intentional homicide' THEN coalesce(total_vitimas, 0) END) AS hom_doloso,
  sum(CASE WHEN evento = 'Bodily injury followed by death' THEN coalesce(total_vitimas, 0) END) AS lesao,
  sum(CASE WHEN evento = 'Arrest warrant served' THEN coalesce(total, 0) END) AS mandado,
  sum(CASE WHEN evento = 'Traffic death (except intentional homicide)' THEN coalesce(total_vitimas, 0) END) AS transito,
  sum(CASE WHEN evento = 'Death to be clarified (no sign of crime)' THEN coalesce(total_vitimas, 0) END) AS esclarecer,
  sum(CASE WHEN evento = 'Robbery followed by death' THEN coalesce(total_vitimas, 0) END) AS latrocinio,
  sum(CASE WHEN evento = 'Attempted homicide' THEN coalesce(total_vitimas, 0) END) AS tentativa_hom
FROM security_events
GROUP BY uf, municipio
HAVING count(CASE WHEN evento = 'Femicide' THEN 1 END) > 0
"""

STATE_EVENT_INDICATORS_SQL = """
SELECT uf AS sigla_uf, municipio AS nome,
  sum(CASE WHEN evento = 'Cocaine seizure' THEN coalesce(total_peso, 0) END) AS cocaina,
  sum(CASE WHEN evento = 'Cannabis seizure' THEN coalesce(total_peso, 0) END) AS maconha,
  sum(CASE WHEN evento = 'Firearm seized' THEN coalesce(total, 0) END) AS armas,
  sum(CASE WHEN evento = 'Vehicle theft' THEN coalesce(total, 0) END) AS furto_vei,
  sum(CASE WHEN evento = 'Robbery of a financial institution' THEN coalesce(total, 0) END) AS rou_banco,
  sum(CASE WHEN evento = 'Cargo robbery' THEN coalesce(total, 0) END) AS rou_carga,
  sum(CASE WHEN evento = 'Vehicle robbery' THEN coalesce(total, 0) END) AS rou_vei,
  sum(CASE WHEN evento = 'Drug trafficking' THEN coalesce(total, 0) END) AS trafico
FROM security_events
GROUP BY uf, municipio
HAVING count(CASE WHEN evento = 'Cocaine seizure' THEN 1 END) > 0
"""

RESOLVED_UNIT_NAMES_SQL = f"""
WITH m AS ({MUNICIPAL_EVENT_INDICATORS_SQL}),
d AS (SELECT DISTINCT id_municipio, upper(nome) AS nome_upper, sigla_uf FROM unit_directory)
SELECT m.sigla_uf, m.nome, d.id_municipio, m.feminicidio, m.hom_doloso, m.lesao, m.mandado,
       m.transito, m.esclarecer, m.latrocinio, m.tentativa_hom
FROM m LEFT JOIN d ON m.sigla_uf = d.sigla_uf AND m.nome = d.nome_upper
"""

PARSED_COVARIATE_SHEET_SQL = """
SELECT CASE WHEN strpos(municipio, ' ') > 0 THEN split_part(municipio, ' ', 1) ELSE municipio END AS id_municipio_6,
       CASE WHEN strpos(municipio, ' ') > 0 THEN
         trim(regexp_replace(substr(municipio, strpos(municipio, ' ') + 1), '^- ', '')) END AS nome,
       taxa_de_analfabetismo AS taxa_analfabetismo, taxa_de_desemprego_16a_e_mais AS taxa_desemprego,
       gini, pib_per_capita AS pibpc, pct_populacao_com_renda_menor_1_4_sm AS taxa_renda_pobre,
       taxa_de_trabalho_infantil AS taxa_trab_infantil,
       CASE WHEN regexp_full_match(trim(porcentagem_homens_jovens), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(porcentagem_homens_jovens) AS DOUBLE) END AS taxa_homens_jovens,
       valor_2010, valor_2011, valor_2012, valor_2013, valor_2014, valor_2015, valor_2016,
       valor_2017, valor_2018, valor_2019
FROM unit_covariates
"""

RATES_PER_100K_SQL = f"""
WITH v AS ({VIOLENT_DEATHS_BY_UNIT_SQL}),
p AS (SELECT DISTINCT id_municipio, populacao FROM population_counts WHERE ano = 2019)
SELECT v.id_municipio, p.populacao,
       CASE WHEN p.populacao IS NULL OR p.populacao = 0 THEN NULL
            ELSE v.mortes_violentas / p.populacao * 100000 END AS mortes_violentas
FROM v LEFT JOIN p ON v.id_municipio = p.id_municipio
"""


def _rate(col: str) -> str:
    return f"CASE WHEN p.populacao IS NULL OR p.populacao = 0 THEN NULL ELSE r.{col} / p.populacao * 100000 END AS {col}"


MUNICIPAL_INDICATORS_SQL = f"""
WITH r0 AS ({RESOLVED_UNIT_NAMES_SQL}),
v AS ({VIOLENT_DEATHS_BY_UNIT_SQL}),
p AS (SELECT DISTINCT id_municipio, populacao FROM population_counts WHERE ano = 2019),
c AS ({PARSED_COVARIATE_SHEET_SQL}),
r AS (SELECT r0.*, v.mortes_violentas FROM r0 LEFT JOIN v ON r0.id_municipio = v.id_municipio)
SELECT r.id_municipio, r.nome, r.sigla_uf, p.populacao,
  {", ".join(_rate(c) for c in ["feminicidio", "hom_doloso", "lesao", "mandado", "transito", "esclarecer", "latrocinio", "tentativa_hom", "mortes_violentas"])},
  c.taxa_analfabetismo, c.taxa_desemprego, c.gini, c.pibpc, c.taxa_renda_pobre, c.taxa_trab_infantil,
  c.taxa_homens_jovens, c.valor_2010, c.valor_2011, c.valor_2012, c.valor_2013, c.valor_2014,
  c.valor_2015, c.valor_2016, c.valor_2017, c.valor_2018, c.valor_2019
FROM r LEFT JOIN p ON r.id_municipio = p.id_municipio
LEFT JOIN c ON substr(r.id_municipio, 1, length(r.id_municipio) - 1) = c.id_municipio_6
"""

RECONCILED_HOMICIDES_SQL = """
WITH years AS (SELECT year(data_referencia) AS ano FROM security_events INTERSECT SELECT ano FROM death_counts),
names AS (
    SELECT sigla_uf, lower(strip_accents(regexp_replace(nome, '^\\s+|\\s+$', '', 'g'))) AS name, min(id_municipio) AS id_municipio
    FROM unit_directory GROUP BY ALL HAVING count(DISTINCT id_municipio) = 1),
police AS (
    SELECT n.id_municipio, year(e.data_referencia) AS ano, e.total_vitimas AS victims, 0 AS deaths
    FROM security_events e LEFT JOIN names n ON e.uf = n.sigla_uf
     AND lower(strip_accents(regexp_replace(e.municipio, '^\\s+|\\s+$', '', 'g'))) = n.name
    WHERE e.evento = 'Intentional homicide'),
health AS (
    SELECT id_municipio, ano, 0 AS victims, numero_obitos AS deaths FROM death_counts
    WHERE substr(causa_basica, 1, 3) BETWEEN 'X85' AND 'X99' OR substr(causa_basica, 1, 3) BETWEEN 'Y00' AND 'Y09')
SELECT id_municipio, CAST(ano AS INTEGER) AS ano, CAST(coalesce(sum(victims), 0) AS DOUBLE) AS police_victims,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS health_deaths,
       CAST(coalesce(sum(victims), 0) - coalesce(sum(deaths), 0) AS DOUBLE) AS difference
FROM (SELECT * FROM police UNION ALL SELECT * FROM health) WHERE ano IN (SELECT ano FROM years)
GROUP BY id_municipio, ano
"""

COVARIATES_ON_SHARED_COLUMNS_SQL = f"""
WITH u AS (SELECT DISTINCT id_municipio, id_municipio_6, nome FROM unit_directory),
l AS (SELECT r.* REPLACE (u.nome AS nome) FROM ({RESOLVED_UNIT_NAMES_SQL}) r LEFT JOIN u USING (id_municipio)),
s AS (SELECT c.* EXCLUDE (id_municipio_6, nome), u.id_municipio AS id, u.nome AS name
      FROM ({PARSED_COVARIATE_SHEET_SQL}) c LEFT JOIN u USING (id_municipio_6))
SELECT l.id_municipio, l.nome, l.* EXCLUDE (id_municipio, nome), s.* EXCLUDE (id, name)
FROM l LEFT JOIN s ON l.id_municipio IS NOT DISTINCT FROM s.id AND l.nome IS NOT DISTINCT FROM s.name
"""

EVENTS_BY_CATEGORY_SQL = """
SELECT evento, count(*) AS n FROM security_events GROUP BY evento
"""

EVENT_CATEGORY_LIST_SQL = """
SELECT evento, abrangencia, count(*) AS n FROM security_events GROUP BY evento, abrangencia
"""
