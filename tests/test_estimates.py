"""Tests that sketch-based reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lapsewatch.analytics import estimates
from lapsewatch.analytics.rfm_sql import RFM_BASE_SQL
from lapsewatch.analytics.shop_sql import DATED_PURCHASES, month_start_sql
from tests.compare import collect_rows, fetch_sql_rows
from tests.made_up import Tables


def make_shop_with_buyers(n_buyers, purchases_each=1):
    shop = Tables()
    for purchase_index in range(purchases_each):
        for i in range(n_buyers):
            purchase_date = f"2020-0{1 + i % 2}-{1 + i % 27:02d}"
            items = [(str(i % 9_973), "0")]
            shop.order(f"o{i}-{purchase_index}", f"p{i}", purchase_date, items)
    return shop


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset whose monthly distinct buyers exceed the sketch capacity."""
    return make_shop_with_buyers(40_000).write(tmp_path_factory.mktemp("crowd"))


@pytest.fixture(params=["crowd_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    monthly_buyers_sql = f"""
    SELECT {month_start_sql("bought_at")}, list(customer_unique_id)
    FROM {DATED_PURCHASES} GROUP BY 1 ORDER BY 1
    """
    actual = sorted(collect_rows(estimates.approx_active_customers(spark, data_dir)))
    cumulative_buyers = set()
    for row, (month, buyers) in zip(
        actual, fetch_sql_rows(data_dir, monthly_buyers_sql), strict=True
    ):
        cumulative_buyers.update(buyers)
        assert row[:2] == (month, len(buyers))
        assert row[2:] == pytest.approx(
            (len(set(buyers)), len(cumulative_buyers)), rel=0.05
        )


def test_repeat_purchases_do_not_change_buyer_estimates(spark, crowd_dir, tmp_path):
    baseline, with_repeats = (
        sorted(
            collect_rows(
                estimates.approx_active_customers(spark, input_dir).drop("purchases")
            )
        )
        for input_dir in (
            crowd_dir,
            make_shop_with_buyers(40_000, purchases_each=2).write(tmp_path),
        )
    )
    assert baseline == with_repeats


def test_cutpoints_are_observed_values_within_rank_tolerance(spark, data_dir):
    actual = estimates.approx_rfm_cutpoints(spark, data_dir).collect()
    for metric in estimates.METRIC_COLUMNS:
        exact_sql = f"SELECT {metric}::DOUBLE AS v FROM ({RFM_BASE_SQL}) WHERE v NOTNULL ORDER BY 1"
        values = [value for (value,) in fetch_sql_rows(data_dir, exact_sql)]
        cutpoints = sorted(row[1:] for row in actual if row.measure == metric)
        assert [pct for pct, _, _ in cutpoints] == ([20, 40, 60, 80] if values else [])
        for pct, n_values, cutpoint in cutpoints:
            min_rank = bisect_left(values, cutpoint) + 1
            max_rank = bisect_right(values, cutpoint)
            tolerance = 0.001 * len(values) + 1
            assert n_values == len(values) and min_rank <= max_rank
            assert min_rank - tolerance <= pct / 100 * n_values <= max_rank + tolerance


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    rows_by_column = {
        row[0]: row for row in estimates.approx_frequent_keys(spark, data_dir).collect()
    }
    for table, column in estimates.JOIN_KEYS:
        exact_sql = f"SELECT {column}::TEXT AS v, count(*) FROM {table.name} WHERE v NOTNULL GROUP BY 1"
        counts, row = dict(fetch_sql_rows(data_dir, exact_sql)), rows_by_column[column]
        total = sum(counts.values())
        assert row.n_values == total and row.est_rows == sorted(
            row.est_rows, reverse=True
        )
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= set(
            row.key_values
        )
        for key, estimate in zip(row.key_values, row.est_rows, strict=True):
            assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])
