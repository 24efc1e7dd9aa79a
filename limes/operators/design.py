"""Design columns: treatment groups, arcs, signed running variable, exposure
labels, treatment schemes and moderator columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Macro-regions ("arcs") of the border strip by state abbreviation.
ARCS = {
    "Arco Norte": ["AP", "PA", "AM", "AC", "RR"],
    "Arco Central": ["RO", "MS", "MT", "SP"],
    "Arco Sul": ["PR", "SC", "RS"],
}
# States whose untreated units form the control side of the cutoff line.
DESIGN_STATES = ["AC", "AM", "AP", "PA", "RR", "RO", "MS", "MT", "SP", "PR", "SC", "RS"]
# Neighbouring countries flagged for each unit, with spaces as underscores.
NEIGHBOUR_COUNTRIES = ["Argentina", "Bolivia", "Colombia", "French Guiana", "Guyana", "Suriname",
                       "Paraguay", "Peru", "Uruguay", "Venezuela"]
COUNTRY_FLAGS = [c.replace(" ", "_") for c in NEIGHBOUR_COUNTRIES]

TREATMENT, CONTROL = "treatment", "control"
# Treatment schemes by exposure label: scheme -> (treated labels, control labels).
SCHEMES = {
    "Grupos": (["100", "101", "110", "111"], ["000"]),
    "Grupo": (["110", "111"], ["000", "100", "101"]),
}
ARC_DUMMIES = {"dummy_arco_central": "Arco Central", "dummy_arco_norte": "Arco Norte", "dummy_arco_sul": "Arco Sul"}


def arc_of(state: Column) -> Column:
    """Arc of a state abbreviation; states in no arc give null."""
    expr = None
    for arc, states in ARCS.items():
        expr = F.when(state.isin(states), arc) if expr is None else expr.when(state.isin(states), arc)
    return expr


def group_of(is_treated: Column) -> Column:
    return F.when(is_treated, TREATMENT).otherwise(CONTROL)


def signed_distance(distance: Column, groups: Column) -> Column:
    """Controls negative, treated positive; a missing group gives null."""
    return F.when(groups == CONTROL, -distance).when(groups == TREATMENT, distance)


def exposure_flags(df: DataFrame, has_seat: str, flags: Sequence[str], border_distance: str,
                   threshold_m: float = 150000.0) -> DataFrame:
    """Add ``m_ff``, ``m_fronteira``, ``m_sedeff`` and the three-character ``label``.

    ``m_ff``: treated with a seat (false for controls, null for a treated unit
    without a seat). ``m_fronteira``: any neighbour flag set. ``m_sedeff``:
    ``m_ff`` and the seat is strictly closer than ``threshold_m`` to the land
    border. The label is null when any flag is null.
    """
    treated = F.col("groups") == TREATMENT
    m_ff = F.when(~treated, F.lit(False)).when(F.col(has_seat), F.lit(True))
    m_front = F.aggregate(F.array(*[F.col(f) for f in flags]), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) > 0
    df = df.withColumns({"m_ff": m_ff, "m_fronteira": m_front})
    m_sede = F.when(F.col("m_ff") == F.lit(False), F.lit(False)).when(
        F.col("m_ff"), F.col(border_distance) < F.lit(threshold_m))
    df = df.withColumn("m_sedeff", m_sede)
    bit = lambda c: F.col(c).cast("int").cast("string")
    return df.withColumn("label", F.concat(bit("m_ff"), bit("m_fronteira"), bit("m_sedeff")))


def scheme_of(label: Column, scheme: str) -> Column:
    treated, control = SCHEMES[scheme]
    return F.when(label.isin(treated), TREATMENT).when(label.isin(control), CONTROL)


def with_analysis_columns(df: DataFrame) -> DataFrame:
    """Arc dummies (0/1, 0 for a missing arc) and the two treatment schemes."""
    cols = {name: F.coalesce((F.col("arcos") == arc).cast("int"), F.lit(0)) for name, arc in ARC_DUMMIES.items()}
    cols.update({s: scheme_of(F.col("label"), s) for s in SCHEMES})
    return df.withColumns(cols)


def moderator_columns(df: DataFrame, covariates: Sequence[str], x: str) -> DataFrame:
    """``z_NAME`` copies each covariate and ``xz_NAME`` multiplies it by ``x``."""
    cols = {}
    for c in covariates:
        cols[f"z_{c}"] = F.col(c)
        cols[f"xz_{c}"] = F.col(c) * F.col(x)
    return df.withColumns(cols)


def moderator_names(covariates: Sequence[str]) -> list[str]:
    """Seven covariates followed by each one multiplied by the running variable."""
    return [f"z_{c}" for c in covariates] + [f"xz_{c}" for c in covariates]
