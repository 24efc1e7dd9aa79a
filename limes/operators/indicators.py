"""Indicator ETL: event and death records into per-unit counts and rates.

Every operator is a lazy DataFrame transformation. Wide indicator tables are
built with one conditional aggregate over the long event table (one scan, one
shuffle on the key) instead of one aggregate and one join per category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limes.functions.codes import ASSAULT_CAUSE_PREFIXES, has_prefix, is_violent_cause

# Municipal indicators of the event sheet: output column, event label, measure.
MUNICIPAL_INDICATORS = [
    ("feminicidio", "Femicide", "total_vitimas"),
    ("hom_doloso", "Intentional homicide", "total_vitimas"),
    ("lesao", "Bodily injury followed by death", "total_vitimas"),
    ("mandado", "Arrest warrant served", "total"),
    ("transito", "Traffic death (except intentional homicide)", "total_vitimas"),
    ("esclarecer", "Death to be clarified (no sign of crime)", "total_vitimas"),
    ("latrocinio", "Robbery followed by death", "total_vitimas"),
    ("tentativa_hom", "Attempted homicide", "total_vitimas"),
]
MUNICIPAL_ANCHOR = "feminicidio"

# State-level indicators of the event sheet: output column, event label, measure.
STATE_INDICATORS = [
    ("cocaina", "Cocaine seizure", "total_peso"),
    ("maconha", "Cannabis seizure", "total_peso"),
    ("armas", "Firearm seized", "total"),
    ("furto_vei", "Vehicle theft", "total"),
    ("rou_banco", "Robbery of a financial institution", "total"),
    ("rou_carga", "Cargo robbery", "total"),
    ("rou_vei", "Vehicle robbery", "total"),
    ("trafico", "Drug trafficking", "total"),
]
STATE_ANCHOR = "cocaina"

# Covariate sheet columns: output name, sheet name.
COVARIATE_COLUMNS = [
    ("taxa_analfabetismo", "taxa_de_analfabetismo"),
    ("taxa_desemprego", "taxa_de_desemprego_16a_e_mais"),
    ("gini", "gini"),
    ("pibpc", "pib_per_capita"),
    ("taxa_renda_pobre", "pct_populacao_com_renda_menor_1_4_sm"),
    ("taxa_trab_infantil", "taxa_de_trabalho_infantil"),
]
YEARLY_OUTCOMES = [f"valor_{y}" for y in range(2010, 2020)]
COVARIATES = [c for c, _ in COVARIATE_COLUMNS] + ["taxa_homens_jovens"]


def weighted_count(df: DataFrame, keys: Sequence[str], weight: str, name: str) -> DataFrame:
    """Rows per key weighted by ``weight``; a group whose weights are all null gives 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(weight), F.lit(0)).alias(name))


def violent_deaths(deaths: DataFrame, year: int | None = None, by_year: bool = False,
                   name: str = "mortes_violentas") -> DataFrame:
    """Violent deaths per unit of residence (and per year when ``by_year``).

    Rows with a null unit are left out, repeated rows count each time, and a
    null count adds 0. The year filter and the cause test reach the scan.
    """
    rows = deaths.filter(F.col("id_municipio").isNotNull() & is_violent_cause(F.col("causa_basica")))
    if year is not None:
        rows = rows.filter(F.col("ano") == F.lit(year))
    keys = ["id_municipio", "ano"] if by_year else ["id_municipio"]
    return weighted_count(rows, keys, "numero_obitos", name).withColumn(name, F.col(name).cast("bigint"))


def indicator_table(events: DataFrame, keys: dict[str, str], indicators, anchor: str | None,
                    label_col: str = "evento") -> DataFrame:
    """Widen long event rows into one column per indicator.

    ``keys`` maps output key names to input columns; null keys group together.
    Each indicator ``(name, label, measure)`` sums ``measure`` over the rows
    with that label, null measures counting 0; a label with no row for a key
    stays null. Only keys with at least one row of the ``anchor`` indicator are
    kept (``anchor=None`` keeps every key).
    """
    label = F.col(label_col)
    aggs = [F.sum(F.when(label == lab, F.coalesce(F.col(m), F.lit(0.0)))).alias(n) for n, lab, m in indicators]
    labels = {n: lab for n, lab, _ in indicators}
    if anchor is not None:
        aggs.append(F.count(F.when(label == labels[anchor], 1)).alias("_anchor_rows"))
    relevant = events.filter(label.isin(list(labels.values())))
    out = relevant.select(*[F.col(src).alias(dst) for dst, src in keys.items()], label_col,
                          *sorted({m for _, _, m in indicators})).groupBy(*keys.keys()).agg(*aggs)
    if anchor is not None:
        out = out.filter(F.col("_anchor_rows") > 0).drop("_anchor_rows")
    return out


def municipal_indicators(events: DataFrame) -> DataFrame:
    return indicator_table(events, {"sigla_uf": "uf", "nome": "municipio"}, MUNICIPAL_INDICATORS, MUNICIPAL_ANCHOR)


def state_indicators(events: DataFrame) -> DataFrame:
    return indicator_table(events, {"sigla_uf": "uf", "nome": "municipio"}, STATE_INDICATORS, STATE_ANCHOR)


def resolve_names(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Attach ``id_municipio`` by state and the upper-cased directory name.

    Accents are kept and nothing is trimmed, so a name spelled differently
    stays unmatched with a null id. Exact repeats of a directory row count
    once; a name shared by two units of one state gives one row per unit.
    """
    names = directory.select("id_municipio", F.upper("nome").alias("_name_upper"),
                             F.col("sigla_uf").alias("_uf")).distinct()
    joined = rows.join(names, (rows["sigla_uf"] == names["_uf"]) & (rows["nome"] == names["_name_upper"]), "left")
    other = [c for c in rows.columns if c not in ("sigla_uf", "nome")]
    return joined.select("sigla_uf", "nome", "id_municipio", *other)


def plain_name(name: Column) -> Column:
    """A name without outer white space, comparing equal whatever its case and diacritics."""
    return F.collate(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""), "UNICODE_CI_AI")


def reconciled_homicides(events: DataFrame, deaths: DataFrame, directory: DataFrame) -> DataFrame:
    """Police homicide victims and health assault deaths per ``id_municipio, ano``.

    Only years that both tables hold are counted. Police rows find their unit
    by state and name; those with no name, an unknown one or one that several
    units of the state share stay under a null unit, so nothing is lost. Both
    sources are summed before they meet, which keeps a frequent name one row.
    """
    year = F.year("data_referencia")
    years = events.select(year.alias("ano")).distinct().join(deaths.select("ano").distinct(), "ano")
    names = directory.groupBy(F.col("sigla_uf").alias("uf"), plain_name(F.col("nome")).alias("_name")) \
        .agg(F.min("id_municipio").alias("id_municipio"), F.max("id_municipio").alias("_last")) \
        .filter(F.col("id_municipio") == F.col("_last")).drop("_last")
    police = events.filter(F.col("evento") == "Intentional homicide") \
        .groupBy("uf", "municipio", year.alias("ano")).agg(F.sum("total_vitimas").alias("victims")) \
        .withColumn("_name", plain_name(F.col("municipio"))).join(names, ["uf", "_name"], "left") \
        .select("id_municipio", "ano", "victims", F.lit(0).cast("long").alias("deaths"))
    health = deaths.filter(has_prefix(F.col("causa_basica"), ASSAULT_CAUSE_PREFIXES)) \
        .groupBy("id_municipio", "ano").agg(F.sum("numero_obitos").alias("deaths")) \
        .select("id_municipio", "ano", F.lit(0.0).alias("victims"), "deaths")
    both = police.unionByName(health).join(years, "ano", "left_semi").groupBy("id_municipio", "ano").agg(
        F.coalesce(F.sum("victims"), F.lit(0.0)).alias("police_victims"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("health_deaths"))
    return both.withColumn("difference", F.col("police_victims") - F.col("health_deaths"))


def latest_population(population: DataFrame, year: int) -> DataFrame:
    """Population of each unit in ``year``; exact copies collapse to one row."""
    return (population.filter(F.col("ano") == F.lit(year))
            .select("id_municipio", "populacao").dropDuplicates(["id_municipio"]))


def per_capita(value: Column, population: Column, per: float = 100000.0) -> Column:
    """``value / population * per``; null or zero population gives null, never inf or NaN."""
    return F.try_divide(value.cast("double"), population.cast("double")) * F.lit(per)


def rates_per_100k(counts: DataFrame, population: DataFrame, year: int, columns: Sequence[str]) -> DataFrame:
    """Join the year's population to a unit-keyed table and turn ``columns`` into rates."""
    pop = latest_population(population, year)
    joined = counts.join(pop, "id_municipio", "left")
    return joined.withColumns({c: per_capita(F.col(c), F.col("populacao")) for c in columns})


def parse_covariate_sheet(sheet: DataFrame) -> DataFrame:
    """Split the sheet label into code and name and type the share column.

    The code is the text before the first space; the name is the rest with a
    leading ``- `` removed and outer white space trimmed. The young-men share
    is read as a point decimal; anything else (a dash, ``n/d``, a comma
    decimal, empty text) becomes null.
    """
    label = F.col("municipio")
    cut = F.instr(label, " ")
    rest = F.when(cut > 0, F.expr("substring(municipio, instr(municipio, ' ') + 1)"))
    share = F.trim(F.col("porcentagem_homens_jovens"))
    numeric = share.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return sheet.select(
        F.when(cut > 0, F.substring_index(label, " ", 1)).otherwise(label).alias("id_municipio_6"),
        F.trim(F.regexp_replace(rest, r"^- ", "")).alias("nome"),
        *[F.col(src).alias(dst) for dst, src in COVARIATE_COLUMNS],
        F.when(numeric, share.try_cast("double")).alias("taxa_homens_jovens"),
        *YEARLY_OUTCOMES,
    )


def death_star_join(deaths: DataFrame, states: DataFrame, units: DataFrame, causes: DataFrame) -> DataFrame:
    """Death rows with state, unit and cause names from de-duplicated directories.

    The state and cause directories have a fixed size and are broadcast; the
    unit directory grows with the map, so its join strategy is left to the
    adaptive planner, which broadcasts it when its measured size allows.
    """
    st = F.broadcast(states.select(F.col("sigla").alias("_sigla"), F.col("nome").alias("nome_uf")).distinct())
    un = units.select(F.col("id_municipio").alias("_id"), F.col("nome").alias("nome_municipio")).distinct()
    ca = F.broadcast(causes.select(F.col("subcategoria").alias("_code"), "descricao_categoria",
                                   "descricao_capitulo").distinct())
    base = deaths.select("ano", "sigla_uf", "id_municipio", "causa_basica", "numero_obitos")
    out = (base.join(st, base["sigla_uf"] == st["_sigla"], "left")
           .join(un, base["id_municipio"] == un["_id"], "left")
           .join(ca, base["causa_basica"] == ca["_code"], "left"))
    return out.select("ano", "sigla_uf", "id_municipio", "causa_basica", "numero_obitos", "nome_uf",
                      "nome_municipio", "descricao_categoria", "descricao_capitulo")


def death_record_reason(df: DataFrame) -> Column:
    """First failing check of a death record, or null for a usable row."""
    return (F.when(F.col("id_municipio").isNull(), "null_unit")
            .when(F.col("causa_basica").isNull(), "null_cause")
            .when(F.col("numero_obitos").isNull(), "null_count")
            .when(F.col("numero_obitos") < 0, "negative_count"))


def municipal_table(named: DataFrame, population: DataFrame, deaths_2019: DataFrame,
                    covariates: DataFrame, year: int) -> DataFrame:
    """Assemble the per-unit table of rates from its resolved parts."""
    pop = latest_population(population, year)
    rates = [n for n, _, _ in MUNICIPAL_INDICATORS] + ["mortes_violentas"]
    joined = (named.join(pop, "id_municipio", "left")
              .join(deaths_2019, "id_municipio", "left"))
    joined = joined.withColumns({c: per_capita(F.col(c), F.col("populacao")) for c in rates})
    cov = covariates.drop("nome")
    joined = joined.join(cov, F.expr("substring(id_municipio, 1, length(id_municipio) - 1)") == cov["id_municipio_6"], "left")
    return joined.select("id_municipio", "nome", "sigla_uf", "populacao", *rates, *COVARIATES, *YEARLY_OUTCOMES)
