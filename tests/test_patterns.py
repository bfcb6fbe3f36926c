"""Test business pattern statistics on small inputs with hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tablelore.plans import patterns
from tests.support import add_parquet_file, make_arrow_table, index_by_key


def write_moves(tmp_path, **columns):
    return add_parquet_file(
        tmp_path, "moves", [dict(zip(columns, row)) for row in zip(*columns.values())]
    )


def get_field_values(row, *fields):
    return [row[field] for field in fields]


def test_correlation_handles_ties_nulls_and_nans(spark, tmp_path):
    folder = write_moves(
        tmp_path, crew_size=[1, 2, 2, 10, None, 3], labor_hrs=[1, 3, 2, 4, 0, math.nan]
    )
    actual = index_by_key(
        patterns.correlation_pairs(spark, folder), "column_a", "column_b"
    )
    row = actual["crew_size", "labor_hrs"]
    # Centred sums of products and squares: 13.5, 52.75 and 5 for values; 4.5, 4.5 and 5 for ranks.
    expected = [4, 13.5 / math.sqrt(52.75 * 5), 4.5 / math.sqrt(4.5 * 5)]
    assert get_field_values(
        row, "pair_count", "correlation", "rank_correlation"
    ) == pytest.approx(expected)


def test_association_on_two_by_three_contingency_table(spark, tmp_path):
    folder = write_moves(tmp_path, move_status="xxxxyyyy", svc_tier="ppqqqqrr")
    actual = index_by_key(
        patterns.category_association(spark, folder), "column_a", "column_b"
    )
    # Each p and r cell has expected count 1 and observed count 2 or 0, so chi-squared is 4.
    fields = "pair_count", "cramers_v", "determination"
    assert get_field_values(
        actual["move_status", "svc_tier"], *fields
    ) == pytest.approx([8, 0.5**0.5, 4 / 8])
    assert get_field_values(
        actual["svc_tier", "move_status"], *fields
    ) == pytest.approx([8, 0.5**0.5, 6 / 8])


def test_drift_skips_empty_months(spark, tmp_path):
    timestamps = [datetime(2024, 1, 9)] * 4 + [datetime(2024, 3, 9)] * 2
    folder = write_moves(
        tmp_path, updated_at=timestamps, svc_tier=["a", "a", "b", None, "a", "c"]
    )
    row = index_by_key(patterns.distribution_drift(spark, folder), "column_name")[
        "svc_tier"
    ]
    # The category proportions change by 0, 1/4, 1/4 and 1/2.
    assert list(row.values())[1:] == [date(2024, 3, 1), date(2024, 1, 1), 0.5, 1, 2]


def test_seasonality_index_for_high_and_low_volume_days(spark, tmp_path):
    days = [date(2024, 1, 1)] * 3 + [date(2024, 2, 6)]
    folder = write_moves(tmp_path, svc_dt=days, revenue_amt=[10, 20, 30, 60])
    actual = index_by_key(patterns.seasonality_index(spark, folder), "grain", "bucket")
    # The overall baseline is 2 moves per day with a mean revenue of 30.
    for grain in ("month", "weekday"):
        assert list(actual[grain, 1].values())[2:] == pytest.approx(
            [3, 1.5, 20, 2 / 3, True, False]
        )
        assert list(actual[grain, 2].values())[2:] == pytest.approx(
            [1, 0.5, 60, 2, False, True]
        )


def test_autocorrelation_at_weekly_lag(spark, tmp_path):
    folder = write_moves(
        tmp_path, branch_id=[1, 1], svc_dt=[date(2024, 1, 1), date(2024, 1, 8)]
    )
    actual = index_by_key(patterns.seasonal_periods(spark, folder), "lag_days")
    # Two of 8 days deviate from the mean by 3/4 and six by 1/4, giving (9/16) / (24/16) at lag 7.
    assert get_field_values(actual[7], "day_count", "autocorrelation") == pytest.approx(
        [8, 0.375]
    )
    assert actual[30]["autocorrelation"] is None


def test_geo_variation_with_two_states_and_unmatched_branch(spark, tmp_path):
    folder = write_moves(tmp_path, branch_id=[1, 1, 2, 9], revenue_amt=[10, 30, 80, 40])
    branches = [(1, "West", "CA"), (2, "West", "OR")]
    schema = "branch_id bigint, region_name string, state_cd string"
    add_parquet_file(tmp_path, "branches", make_arrow_table(schema, branches))
    actual = index_by_key(
        patterns.geo_variation(spark, folder), "region_name", "state_cd"
    )
    # The overall mean revenue is 40.
    assert list(actual["West", "CA"].values())[3:] == pytest.approx(
        [2, 0.5, 20, 200**0.5, 0.5]
    )
    assert list(actual["West", ""].values())[3:] == pytest.approx(
        [3, 0.75, 40, 1300**0.5, 1]
    )
    assert list(actual["unknown", "unknown"].values())[3:] == [1, 0.25, 40, None, 1]
