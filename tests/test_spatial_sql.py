import pytest

from limes.plans import describe_job as dj
from limes.plans import spatial_job as sj
from tests.helpers import assert_matches

CASES = [
    (sj.unit_boundary_edges, sj.UNIT_BOUNDARY_EDGES_SQL),
    (sj.dissolve_treated_region, sj.DISSOLVED_TREATED_REGION_SQL),
    (sj.land_border_line, sj.LAND_BORDER_LINE_SQL),
    (sj.rd_cutoff_line, sj.RD_CUTOFF_LINE_SQL),
    (sj.strip_state_area_ranking, sj.STRIP_STATE_AREA_RANKING_SQL),
    (dj.arc_totals_and_shares, dj.ARC_TOTALS_AND_SHARES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root001, query, sql):
    assert assert_matches(query(spark, root001), root001, sql) > 0
