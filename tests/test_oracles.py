"""Every query with a stated result is compared with its reference SQL, run by
DuckDB over the same Parquet tables, on a small scale factor and on the table
copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_over, norm_rows
from panelkit import queries as q
from panelkit.operators import aggregates_sql as aq
from panelkit.operators import dedup_sql as dq
from panelkit.operators import derived_sql as dv
from panelkit.operators import features_sql as fq
from panelkit.operators import places_sql as plq
from panelkit.operators import profile_sql as pq
from panelkit.operators import sampling_sql as sq
from panelkit.operators import timeseries_sql as tq
from panelkit.operators import updates_sql as uq
from panelkit.operators import validation_sql as vq
from panelkit.plans import comparisons_sql as cs
from panelkit.plans import reports_sql as rs

PAIRS = {
    "clean_panel": (q.clean_panel, rs.CLEAN_PANEL),
    "yearly_peak": (q.yearly_peak, rs.YEARLY_PEAK),
    "deaths_by_group_year": (q.deaths_by_group_year, rs.DEATHS_BY_GROUP_YEAR),
    "deaths_by_group_year_last": (q.deaths_by_group_year_last, rs.DEATHS_BY_GROUP_YEAR_LAST),
    "monthly_fatality_rate": (q.monthly_fatality_rate, rs.MONTHLY_FATALITY_RATE),
    "testing_vaccination_status": (q.testing_vaccination_status, rs.TESTING_VACCINATION_STATUS),
    "entity_testing_vaccination": (q.entity_testing_vaccination, rs.ENTITY_TESTING_VACCINATION),
    "mortality_hospital_monthly": (q.mortality_hospital_monthly, rs.MORTALITY_HOSPITAL_MONTHLY),
    "entity_mortality_hospital": (q.entity_mortality_hospital, rs.ENTITY_MORTALITY_HOSPITAL),
    "daily_hospital_load": (q.daily_hospital_load, rs.DAILY_HOSPITAL_LOAD),
    "reproduction_by_group": (q.reproduction_by_group, rs.REPRODUCTION_BY_GROUP),
    "vaccination_coverage": (q.vaccination_coverage, rs.VACCINATION_COVERAGE),
    "risk_factor_means": (q.risk_factor_means, rs.RISK_FACTOR_MEANS),
    "highest_excess_mortality": (q.highest_excess_mortality, rs.HIGHEST_EXCESS_MORTALITY),
    "lowest_excess_mortality": (q.lowest_excess_mortality, rs.LOWEST_EXCESS_MORTALITY),
    "keyed_panel": (q.keyed_panel, dq.KEYED_PANEL),
    "panel_exact_dedup": (q.panel_exact_dedup, dq.PANEL_EXACT_DEDUP),
    "panel_key_conflicts": (q.panel_key_conflicts, dq.PANEL_KEY_CONFLICTS),
    "preview_rows": (q.preview_rows, dq.PREVIEW_ROWS),
    "panel_validation": (q.panel_validation, vq.PANEL_VALIDATION),
    "table_shape": (q.table_shape, pq.TABLE_SHAPE),
    "column_profile": (q.column_profile, pq.COLUMN_PROFILE),
    "type_census": (q.type_census, pq.TYPE_CENSUS),
    "describe_columns": (q.describe_columns, pq.DESCRIBE_COLUMNS),
    "null_counts": (q.null_counts, pq.NULL_COUNTS),
    "distinct_values": (q.distinct_values, pq.DISTINCT_VALUES),
    "histogram": (q.histogram, pq.HISTOGRAM),
    "pair_density": (q.pair_density, pq.PAIR_DENSITY),
    "country_monthly_totals": (q.country_monthly_totals, aq.COUNTRY_MONTHLY_TOTALS),
    "lag_features": (q.lag_features, tq.LAG_FEATURES),
    "moving_average": (q.moving_average, tq.MOVING_AVERAGE),
    "days_since_start": (q.days_since_start, tq.DAYS_SINCE_START),
    "reporting_gaps": (q.reporting_gaps, tq.REPORTING_GAPS),
    "series_completeness": (q.series_completeness, tq.SERIES_COMPLETENESS),
    "feed_coverage": (q.feed_coverage, uq.FEED_COVERAGE),
    "train_test_split": (q.train_test_split, sq.TRAIN_TEST_SPLIT),
    "sample_rows": (q.sample_rows, sq.SAMPLE_ROWS),
    "category_encoding": (q.category_encoding, fq.CATEGORY_ENCODING),
    "correlation_matrix": (q.correlation_matrix, fq.CORRELATION_MATRIX),
    "target_correlations": (q.target_correlations, fq.TARGET_CORRELATIONS),
    "select_correlated": (q.select_correlated, fq.SELECT_CORRELATED),
    "regression_metrics": (q.regression_metrics, fq.REGRESSION_METRICS),
    "latest_indicator_values": (q.latest_indicator_values, uq.LATEST_INDICATOR_VALUES),
    "orphan_updates": (q.orphan_updates, uq.ORPHAN_UPDATES),
    "update_lateness_report": (q.update_lateness_report, uq.UPDATE_LATENESS_REPORT),
    "panel_from_updates": (q.panel_from_updates, uq.PANEL_FROM_UPDATES),
    "apply_indicator_updates": (q.apply_indicator_updates, uq.APPLY_INDICATOR_UPDATES),
    "place_name_resolution": (q.place_name_resolution, plq.PLACE_NAME_RESOLUTION),
    "panel_with_place_attributes": (q.panel_with_place_attributes, plq.PANEL_WITH_PLACE_ATTRIBUTES),
    "panel_file_load": (q.panel_file_load, rs.RAW_PANEL),
    "clean_panel_write": (q.clean_panel_write, rs.CLEAN_PANEL_WRITE),
    "incremental_panel_append": (q.incremental_panel_append, rs.RAW_PANEL),
    "streaming_monthly_status": (q.streaming_monthly_status, rs.TESTING_VACCINATION_STATUS),
    "updates_stream_upsert": (q.updates_stream_upsert, uq.LATEST_INDICATOR_VALUES),
    "streaming_daily_update_counts": (q.streaming_daily_update_counts, uq.STREAMING_DAILY_UPDATE_COUNTS),
    "preprocessing_job": (q.preprocessing_job, rs.NULL_AUDIT),
    "excess_mortality_job": (q.excess_mortality_job, rs.EXCESS_MORTALITY_SIDES),
    "hospital_load_job": (q.hospital_load_job, rs.HOSPITAL_LOAD_BY_PERIOD),
    "reproduction_rate_job": (q.reproduction_rate_job, rs.REPRODUCTION_BY_GROUP),
    "vaccination_share_job": (q.vaccination_share_job, rs.VACCINATION_SHARE),
    "indicator_value_history": (q.indicator_value_history, uq.INDICATOR_VALUE_HISTORY),
    "continuous_daily_panel": (q.continuous_daily_panel, tq.CONTINUOUS_DAILY_PANEL),
    "place_alias_conflicts": (q.place_alias_conflicts, plq.PLACE_ALIAS_CONFLICTS),
    "suspect_daily_counts": (q.suspect_daily_counts, tq.SUSPECT_DAILY_COUNTS),
    "correction_impact_job": (q.correction_impact_job, uq.CORRECTION_IMPACT),
    "corrected_panel_job": (q.corrected_panel_job, dv.CORRECTED_PANEL),
    "cases_to_deaths_lag": (q.cases_to_deaths_lag, cs.CASES_TO_DEATHS_LAG),
    "excess_mortality_risk_factors": (q.excess_mortality_risk_factors, cs.EXCESS_MORTALITY_RISK_FACTORS),
    "geographic_spread_job": (q.geographic_spread_job, cs.GEOGRAPHIC_SPREAD),
    "vaccination_fatality_job": (q.vaccination_fatality_job, cs.VACCINATION_FATALITY),
    "reproduction_rate_estimate": (q.reproduction_rate_estimate, tq.REPRODUCTION_RATE_ESTIMATE),
    "outbreak_waves_job": (q.outbreak_waves_job, cs.OUTBREAK_WAVES),
    "vaccination_rollout_job": (q.vaccination_rollout_job, cs.VACCINATION_ROLLOUT),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_over(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, ducks, name, folder):
    query, sql = PAIRS[name]
    got = query(spark, data_dir(folder))
    want = ducks[folder].execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    assert norm_rows(got.collect()) == norm_rows(want_rows)
