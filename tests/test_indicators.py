import pytest

from limes.plans import indicator_job as job
from tests.helpers import assert_matches

CASES = [
    (job.violent_deaths_by_unit, job.VIOLENT_DEATHS_BY_UNIT_SQL),
    (job.violent_deaths_by_unit_year, job.VIOLENT_DEATHS_BY_UNIT_YEAR_SQL),
    (job.death_star_join, job.DEATH_STAR_JOIN_SQL),
    (job.quarantine_death_records, job.QUARANTINED_DEATH_RECORDS_SQL),
    (job.municipal_event_indicators, job.MUNICIPAL_EVENT_INDICATORS_SQL),
    (job.state_event_indicators, job.STATE_EVENT_INDICATORS_SQL),
    (job.resolve_unit_names, job.RESOLVED_UNIT_NAMES_SQL),
    (job.parse_covariate_sheet, job.PARSED_COVARIATE_SHEET_SQL),
    (job.rates_per_100k, job.RATES_PER_100K_SQL),
    (job.build_municipal_indicators, job.MUNICIPAL_INDICATORS_SQL),
    (job.reconcile_homicide_sources, job.RECONCILED_HOMICIDES_SQL),
    (job.join_covariates_on_shared_columns, job.COVARIATES_ON_SHARED_COLUMNS_SQL),
    (job.split_events_by_category, job.EVENTS_BY_CATEGORY_SQL),
    (job.event_category_list, job.EVENT_CATEGORY_LIST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root001, query, sql):
    assert assert_matches(query(spark, root001), root001, sql) > 0
