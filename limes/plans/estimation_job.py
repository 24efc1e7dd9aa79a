"""Estimation jobs over the analysis frame: RD fits, sweeps and placebos, the
seat design, OLS sweeps and their tables.

Every job states its fits as a list of specs and runs them in one call, so a
sweep costs the same passes over the rows as a single fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limes.functions.stats import corrected_p_values, stars
from limes.operators import design as dz
from limes.operators.bandwidth import bandwidth_table
from limes.operators.boundary_effect import effect_along_line
from limes.operators.indicators import COVARIATES, MUNICIPAL_INDICATORS, YEARLY_OUTCOMES
from limes.operators.linear import OLSModel, ols, ols_fit_statistics
from limes.operators.permutation import permutation_test
from limes.operators.rd import RDSpec, rd_estimate
from limes.plans.analysis_job import analysis_frame, seat_sample
from limes.plans.spatial_job import design_for

X = "distancia_fronteira_interior"
SEAT_X = "distancia_fronteira_terrestre"
Y = "mortes_violentas"
ARC_NAMES = list(dz.ARCS)
SAMPLES = {"pooled": None, "north": "Arco Norte", "central": "Arco Central", "south": "Arco Sul"}
CRIME_OUTCOMES = [n for n, _, _ in MUNICIPAL_INDICATORS]
ALL_OUTCOMES = YEARLY_OUTCOMES + CRIME_OUTCOMES
GEOGRAPHIC = ("dummy_arco_central", "dummy_arco_norte", "dummy_arco_sul", "latitude", "longitude")
MODERATORS = tuple(dz.moderator_names(COVARIATES))


def _frame(spark: SparkSession, root: str) -> DataFrame:
    return analysis_frame(spark, root)


def _by_arc(spark, root, specs, frame=None, x=X) -> DataFrame:
    return rd_estimate(frame if frame is not None else _frame(spark, root), specs, x, "arcos")


def rd_local_linear_fixed_h(spark: SparkSession, root: str, h: float = 40000.0) -> DataFrame:
    """Local-linear jump in violent deaths at the cutoff, per arc, bandwidth ``h``."""
    return _by_arc(spark, root, [RDSpec(a, Y, 0.0, 1, h, h, sample=a) for a in ARC_NAMES])


def rd_local_quadratic(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """Local-quadratic jump, pooled and per arc."""
    specs = [RDSpec("pooled", Y, 0.0, 2, h, h)] + [RDSpec(a, Y, 0.0, 2, h, h, sample=a) for a in ARC_NAMES]
    return _by_arc(spark, root, specs)


def rd_auto_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    """Local-linear jump per arc with the MSE-optimal bandwidth."""
    return _by_arc(spark, root, [RDSpec(a, Y, 0.0, 1, sample=a) for a in ARC_NAMES])


def rd_bandwidth_comparison(spark: SparkSession, root: str, arc: str = "Arco Central",
                            h: float = 40000.0) -> DataFrame:
    """One arc fitted with the automatic bandwidth and with a fixed one."""
    specs = [RDSpec("automatic", Y, 0.0, 1, sample=arc), RDSpec(f"fixed_{int(h / 1000)}km", Y, 0.0, 1, h, h, sample=arc)]
    return _by_arc(spark, root, specs)


def rd_bandwidth_sensitivity(spark: SparkSession, root: str, low: float = 20000.0, high: float = 100000.0,
                             step: float = 10000.0) -> DataFrame:
    """Each arc's local-linear jump over a grid of fixed bandwidths, with the
    automatic bandwidth's fit beside them, to show how the effect moves with h."""
    n = int(round((high - low) / step))
    grid = [low + k * step for k in range(n + 1)]
    specs = [RDSpec(f"{a} h={int(h)}", Y, 0.0, 1, h, h, sample=a) for a in ARC_NAMES for h in grid]
    specs += [RDSpec(f"{a} automatic", Y, 0.0, 1, sample=a) for a in ARC_NAMES]
    return _by_arc(spark, root, specs)


def rd_covariate_adjusted(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """Per arc, adjusted for the seven socio-economic covariates."""
    return _by_arc(spark, root, [RDSpec(a, Y, 0.0, 1, h, h, tuple(COVARIATES), a) for a in ARC_NAMES])


def _with_moderators(frame: DataFrame) -> DataFrame:
    return dz.moderator_columns(frame, COVARIATES, X)


def rd_moderators(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """Per arc, adjusted for the covariates and their products with the running variable."""
    frame = _with_moderators(_frame(spark, root))
    return _by_arc(spark, root, [RDSpec(a, Y, 0.0, 1, h, h, MODERATORS, a) for a in ARC_NAMES], frame)


def _cutoff_id(arc: str, c: float) -> str:
    return f"{arc} c={int(c)}"


def rd_placebo_cutoffs(spark: SparkSession, root: str, cutoffs=(-50000.0, 50000.0), h: float = 40000.0) -> DataFrame:
    """False cutoffs on each arc's whole sample; no jump is expected there."""
    specs = [RDSpec(_cutoff_id(a, c), Y, c, 1, h, h, sample=a) for a in ARC_NAMES for c in cutoffs]
    return _by_arc(spark, root, specs)


def rd_placebo_grid(spark: SparkSession, root: str, step: float = 10000.0, reach: float = 100000.0,
                    h: float = 40000.0) -> DataFrame:
    """Cutoffs from ``-reach`` to ``+reach`` every ``step`` metres, per arc."""
    n = int(round(reach / step))
    cutoffs = [k * step for k in range(-n, n + 1)]
    specs = [RDSpec(_cutoff_id(a, c), Y, c, 1, h, h, sample=a) for a in ARC_NAMES for c in cutoffs]
    return _by_arc(spark, root, specs)


def rd_outcome_sweep(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """Every yearly homicide rate and crime-type rate, per arc, each on its own complete rows."""
    specs = [RDSpec(f"{a}|{o}", o, 0.0, 1, h, h, sample=a) for a in ARC_NAMES for o in ALL_OUTCOMES]
    return _by_arc(spark, root, specs)


def rd_effects_after_correction(spark: SparkSession, root: str) -> DataFrame:
    """The outcome sweep's effects with p-values corrected for the number of tests."""
    tests = rd_outcome_sweep(spark, root).select("spec_id", "estimate_bc", "p_robust")
    return corrected_p_values(tests, "p_robust").withColumn("survives", F.col("p_holm") < 0.05)


def subgroup_specs(h: float | None = 60000.0) -> list[RDSpec]:
    specs = []
    for name, arc in SAMPLES.items():
        covs = tuple(COVARIATES) + (("dummy_arco_central", "dummy_arco_norte") if arc is None else ()) \
            + ("latitude", "longitude")
        for o in YEARLY_OUTCOMES:
            for p in (1, 2):
                specs.append(RDSpec(f"{name}|{o}|p{p}", o, 0.0, p, h, h, covs, arc))
    return specs


def rd_subgroup_sweep(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """The 80-fit sweep: pooled and three arcs, ten yearly outcomes, orders 1 and 2, with covariates."""
    return _by_arc(spark, root, subgroup_specs(h))


def rd_auto_bandwidth_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Automatic bandwidths for every outcome, arc and order, all selected in shared passes."""
    specs = [RDSpec(f"{a}|{o}|p{p}", o, 0.0, p, sample=a) for a in ARC_NAMES for o in ALL_OUTCOMES for p in (1, 2)]
    return _by_arc(spark, root, specs)


def arc_chapter_fits(spark: SparkSession, root: str) -> DataFrame:
    """Per arc, the chapter's fits with automatic bandwidths: the baseline,
    placebo cutoffs at -50 and +50 km, the moderator-adjusted fit and one fit
    per outcome."""
    frame = _with_moderators(_frame(spark, root))
    specs = []
    for a in ARC_NAMES:
        specs.append(RDSpec(f"{a}|baseline", Y, 0.0, 1, sample=a))
        for c in (-50000.0, 50000.0):
            specs.append(RDSpec(f"{a}|placebo c={int(c)}", Y, c, 1, sample=a))
        specs.append(RDSpec(f"{a}|moderators", Y, 0.0, 1, covariates=MODERATORS, sample=a))
        specs += [RDSpec(f"{a}|outcome {o}", o, 0.0, 1, sample=a) for o in ALL_OUTCOMES]
    return _by_arc(spark, root, specs, frame)


def rd_effect_along_cutoff(spark: SparkSession, root: str, h: float = 40000.0) -> DataFrame:
    """The jump in violent deaths at every vertex of the cutoff line, from units within ``h`` metres of it."""
    line = design_for(spark, root).cutoff_line
    points = line.select(F.col("lon1").alias("lon"), F.col("lat1").alias("lat")).union(line.select("lon2", "lat2"))
    rows = _frame(spark, root).select("longitude", "latitude", (F.col("groups") == dz.TREATMENT).alias("treated"),
                                      F.col(Y).alias("y")).dropna()
    return effect_along_line(points, rows, h)


# Windows around the cutoff for local randomisation, in metres, and the
# balance p-value below which a window no longer looks randomly assigned.
RANDOMIZATION_WINDOWS = [5000 * k for k in range(1, 21)]
BALANCED = 0.15


def rd_local_randomization(spark: SparkSession, root: str) -> DataFrame:
    """Treated-control differences in violent deaths in growing windows around
    the cutoff, as if treatment were random there.

    ``balance_p`` is the smallest permutation p-value of the seven covariates;
    ``chosen`` marks each arc's widest window up to which all are balanced.
    """
    arcs = spark.createDataFrame([(a,) for a in ARC_NAMES], "arcos string")
    rows = _frame(spark, root).filter(F.col("arcos").isNotNull() & F.col(X).isNotNull() & F.col(Y).isNotNull())
    windows = F.filter(F.array(*map(F.lit, RANDOMIZATION_WINDOWS)), lambda w: w >= F.abs(X))
    values = F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in (Y, *COVARIATES)])
    long = rows.select("arcos", (F.col(X) >= 0).alias("treated"), F.explode(windows).alias("window_m"), values.alias("v")) \
        .select("arcos", "treated", "window_m", F.inline("v"))
    tests = permutation_test(long, ["arcos", "window_m", "name"], "treated", "value").checkpoint()
    keys = ["arcos", "window_m"]
    balance = tests.filter(F.col("name") != Y).groupBy(*keys).agg(F.min("p_value").alias("balance_p"))
    out = arcs.withColumn("window_m", F.explode(F.array(*map(F.lit, RANDOMIZATION_WINDOWS)))) \
        .join(tests.filter(F.col("name") == Y), keys, "left").join(balance, keys, "left") \
        .withColumn("balance_p", F.when(F.col("p_value").isNotNull(), F.col("balance_p")))
    narrower = Window.partitionBy("arcos").orderBy("window_m")
    balanced = F.col("balance_p").isNotNull() & (F.min("balance_p").over(narrower) >= BALANCED)
    out = out.withColumn("_ok", F.when(balanced, F.col("window_m")))
    widest = F.max("_ok").over(Window.partitionBy("arcos"))
    return out.select(*keys, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_control", "n_treated")],
                      "difference", "p_value", "balance_p",
                      F.coalesce(F.col("window_m") == widest, F.lit(False)).alias("chosen"))


# ------------------------------------------------------------ seat design
def seat_design_rd_fixed_h(spark: SparkSession, root: str, h: float = 100000.0) -> DataFrame:
    """Jump at 150 km from the land border; treated units lie on the left, so
    the treatment effect is minus the estimate."""
    frame = seat_sample(_frame(spark, root))
    return rd_estimate(frame, [RDSpec("seat_design", Y, 150000.0, 1, h, h)], SEAT_X)


COVARIATE_SETS = {
    "none": (),
    "geographic": GEOGRAPHIC,
    "socioeconomic": tuple(COVARIATES),
    "all": tuple(COVARIATES) + GEOGRAPHIC,
}


def rd_covariate_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Seat design at 150 km with automatic bandwidths under four covariate sets."""
    frame = seat_sample(_frame(spark, root))
    specs = [RDSpec(name, Y, 150000.0, 1, covariates=covs) for name, covs in COVARIATE_SETS.items()]
    return rd_estimate(frame, specs, SEAT_X)


def rd_bandwidth_selection(spark: SparkSession, root: str) -> DataFrame:
    """The data-driven bandwidths of the arcs' fits, orders 1 and 2, with and
    without covariates, and of the seat design under its covariate sets."""
    arcs = [RDSpec(f"{a}|{name}|p{p}", Y, 0.0, p, covariates=COVARIATE_SETS[name], sample=a)
            for a in ARC_NAMES for name in ("none", "socioeconomic") for p in (1, 2)]
    seats = [RDSpec(f"seat design|{name}|p1", Y, 150000.0, 1, covariates=covs) for name, covs in COVARIATE_SETS.items()]
    frame = _frame(spark, root)
    return bandwidth_table(frame, arcs, X, "arcos").union(bandwidth_table(seat_sample(frame), seats, SEAT_X))


# -------------------------------------------------------------------- OLS
# Label-defined samples: name -> (treated labels, control labels).
OLS_SAMPLES = {
    "seats_inside_strip": (["101", "111"], ["000"]),
    "border_effect": (["111"], ["100", "101"]),
    "armed_forces_effect": (["100", "101"], ["000"]),
}
OLS_NUMERIC = tuple(COVARIATES) + ("latitude", "longitude")


def _in(labels) -> str:
    return ", ".join(f"'{v}'" for v in labels)


def ols_model(sample: str, outcome: str) -> OLSModel:
    treated, control = OLS_SAMPLES[sample]
    group = (f"CASE WHEN label IN ({_in(treated)}) THEN 'treatment' "
             f"WHEN label IN ({_in(control)}) THEN 'control' END")
    col = f"Grupos__{sample}"
    return OLSModel(f"{sample}:{outcome}", outcome, (col, *OLS_NUMERIC, "arcos"), (col, "arcos"),
                    where=f"{col} IS NOT NULL", derived=((col, group),))


def _rename_group_terms(df: DataFrame) -> DataFrame:
    names = "|".join(OLS_SAMPLES)
    return df.withColumn("term", F.regexp_replace("term", f"^Grupos__({names})", "Grupos"))


def ols_group_effect(spark: SparkSession, root: str, sample: str = "seats_inside_strip",
                     outcome: str = "valor_2019") -> DataFrame:
    """OLS of a yearly homicide rate on the treatment group, covariates, coordinates and arc."""
    out = ols(_frame(spark, root), [ols_model(sample, outcome)])
    return _rename_group_terms(out).orderBy("spec_id", "term_index").drop("term_index")


def ols_sample_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Three label-defined samples times ten yearly outcomes: 30 fits in one pass."""
    models = [ols_model(s, o) for s in OLS_SAMPLES for o in YEARLY_OUTCOMES]
    out = ols(_frame(spark, root), models)
    return _rename_group_terms(out).orderBy("spec_id", "term_index").drop("term_index")


def model_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics of every model of the OLS sweep."""
    models = [ols_model(s, o) for s in OLS_SAMPLES for o in YEARLY_OUTCOMES]
    return ols_fit_statistics(_frame(spark, root), models)


def model_comparison_table(spark: SparkSession, root: str, outcome: str = "valor_2019") -> DataFrame:
    """One row per term and one column per sample: the estimate rounded
    half-even to three decimals followed by its significance stars."""
    models = [ols_model(s, outcome) for s in OLS_SAMPLES]
    coefs = _rename_group_terms(ols(_frame(spark, root), models))
    cell = F.when(F.col("estimate").isNotNull(),
                  F.concat(F.format_string("%.3f", F.bround("estimate", 3)), stars(F.col("p_value"))))
    long = coefs.select(F.regexp_extract("spec_id", r"^([^:]+):", 1).alias("model"), "term", "term_index",
                        cell.alias("cell"))
    wide = long.groupBy("term").pivot("model", list(OLS_SAMPLES)).agg(F.first("cell"))
    order = long.groupBy("term").agg(F.min("term_index").alias("_i"))
    return wide.join(order, "term").orderBy("_i", "term").select("term", *OLS_SAMPLES)
