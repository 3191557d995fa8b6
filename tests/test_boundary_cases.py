"""Boundary cases for the reports, checked against hand-computed results.

Unless a test says otherwise, the snapshot is 2020-12-31 12:00, so a last purchase at ``LINE`` (the
churn cutoff) counts as active and one at ``BEFORE`` (one second earlier) counts as churned.
"""

from decimal import Decimal as D

from lapsewatch.analytics import churn, cohorts, repeat_buying, revenue, rfm
from lapsewatch.ingest import checks
from lapsewatch.modeling import metrics
from lapsewatch.schemas import (
    CATEGORY_TRANSLATION,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import Tables, parse_datetime, make_tiny_shop

LINE = "2020-07-04 12:00:00"
BEFORE = "2020-07-04 11:59:59"


def make_empty_shop() -> Tables:
    return Tables().order("snapshot", "nobody", "2020-12-31 12:00", status="canceled")


def test_first_month_is_per_customer_state_and_nulls_sort_last(spark, tmp_path):
    data_dir = make_tiny_shop().order("o10", "G", None).write(tmp_path)
    assert collect_rows(churn.churn_by_first_month(spark, data_dir)) == [
        (parse_datetime("2020-01-01"), 3, 2, 66.67),
        (parse_datetime("2020-07-01"), 2, 1, 50.0),
        (parse_datetime("2020-12-01"), 1, 0, 0.0),
        (None, 1, 0, 0.0),
    ]


def test_precision_is_zero_for_never_predicted_class(spark, tiny_dir):
    # B, D and F have churned; A, B and D have one order with items.
    assert_same_rows(
        collect_rows(metrics.classification_report(spark, tiny_dir)),
        [
            ("always", "0", 0.0, 0.0, 0.0, 2),
            ("always", "1", 0.6, 1.0, 0.75, 3),
            ("always", "accuracy", None, None, 0.6, 5),
            ("always", "macro avg", 0.3, 0.5, 0.375, 5),
            ("always", "weighted avg", 0.36, 0.6, 0.45, 5),
            ("one_order", "0", 0.5, 0.5, 0.5, 2),
            ("one_order", "1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("one_order", "accuracy", None, None, 0.6, 5),
            ("one_order", "macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
            ("one_order", "weighted avg", 0.6, 0.6, 0.6, 5),
        ],
    )


def test_categories_group_by_english_name_and_unknown_products_get_null(
    spark, tmp_path
):
    shop = make_empty_shop().add(
        PRODUCTS, ("g1", "jogos"), ("g2", "bolas"), ("g3", "casa")
    )
    shop.add(CATEGORY_TRANSLATION, ("jogos", "play"), ("bolas", "play"), ("casa", None))
    shop.order("o1", "A", BEFORE, product="g1").order("o2", "A", LINE, product="g2")
    shop.order("o3", "A", BEFORE, product="g3").order("o4", "B", BEFORE, product="g1")
    shop.order("o5", "B", None, product="unknown")
    actual = collect_rows(churn.churn_by_category(spark, shop.write(tmp_path)))
    assert_same_rows(
        actual, [("play", 2, 1, 50.0), ("casa", 1, 1, 100.0), (None, 1, 0, 0.0)]
    )


def test_multi_item_order_counts_once_per_seller(spark, tmp_path):
    shop = make_empty_shop().add(SELLERS, ("s1", 1, "town", "RJ"))
    shop.order("o1", "A", BEFORE, [("5", "1"), ("7", None)], seller="s1")
    shop.order("o2", "B", BEFORE, seller="s1").order("o3", "B", LINE, seller="s1")
    shop.add(ITEMS, ("o2", 2, None, "s2", None, None, D(1)))
    assert_same_rows(
        collect_rows(churn.churn_by_seller(spark, shop.write(tmp_path))),
        [("s1", "RJ", D("28.00"), 2, 1, 1, 50.0), ("s2", None, None, 1, 0, 1, 100.0)],
    )


def test_zip_centre_counts_duplicates_and_excludes_invalid_coordinates(spark, tmp_path):
    shop = (
        make_empty_shop()
        .order("o1", "A", BEFORE, zip_code=1)
        .order("o2", "A", LINE, zip_code=2)
    )
    shop.order("o3", "B", LINE, zip_code=None).add(
        GEOLOCATION, (None, 5.0, 5.0), (2, 90.1, 0.0)
    )
    points = (
        (0.0, 1.0),
        (0.0, 1.0),
        (4.0, 2.0),
        (90.0, 180.0),
        (7.0, 180.5),
        (7.0, None),
    )
    shop.add(GEOLOCATION, *((1, *point) for point in points))
    assert_same_rows(
        collect_rows(churn.churn_by_zip(spark, shop.write(tmp_path))),
        [
            (1, 1, 1, 100.0, 2.0, 1.5),
            (2, 1, 0, 0.0, None, None),
            (None, 1, 0, 0.0, None, None),
        ],
    )


def test_delivery_delay_uses_calendar_days_of_first_purchase(spark, tmp_path):
    shop = make_empty_shop().order(
        "later", "A", LINE, arrived="2020-12-01", promised="2020-07-10"
    )
    delivery_times = (
        "2020-07-10 23:59",
        "2020-07-11",
        "2020-07-17 23:59",
        "2020-07-18",
        None,
    )
    for person_id, delivered_at in zip("ABCDE", delivery_times):
        shop.order(
            f"first{person_id}",
            person_id,
            BEFORE,
            arrived=delivered_at,
            promised="2020-07-10 12:00",
        )
    assert_same_rows(
        collect_rows(churn.churn_by_delivery_delay(spark, shop.write(tmp_path))),
        [
            ("on_time", 1, 1, 0, 0.0),
            ("late", 2, 0, 2, 100.0),
            ("very_late", 1, 0, 1, 100.0),
            ("unknown", 1, 0, 1, 100.0),
        ],
    )


def test_mean_review_score_rounds_half_away_from_zero_and_preserves_null(
    spark, tmp_path
):
    shop = (
        make_empty_shop()
        .order("o1", "A", BEFORE, scores=[2])
        .order("o2", "A", LINE, scores=[3])
    )
    shop.order("o3", "B", BEFORE, scores=[3, 3, 4]).order(
        "o4", "C", LINE, scores=[-1, -2]
    )
    shop.order("o5", "D", BEFORE, scores=[None])
    actual = collect_rows(churn.churn_by_review_score(spark, shop.write(tmp_path)))
    assert_same_rows(
        actual, [(3, 2, 1, 1, 50.0), (-2, 1, 0, 0, 0.0), (None, 1, 0, 1, 100.0)]
    )


def test_advancing_snapshot_one_second_relabels_customer_without_updates(
    spark, tmp_path
):
    updated_at = parse_datetime("2021-01-02")
    new_snapshot = parse_datetime("2020-12-31 12:00:01")
    shop = make_tiny_shop().add(
        ORDER_UPDATES, (1, updated_at, "o7", "c-o7", "delivered", new_snapshot)
    )
    shop.add(
        ORDER_UPDATES,
        (3, updated_at, "o2", "c-o2", "canceled"),
        (2, updated_at, "o2", "c-o2", "delivered"),
    )
    shop.add(
        ORDER_UPDATES,
        (4, updated_at, "new", "c-o8", "delivered", parse_datetime("2020-12-01")),
    )
    assert_same_rows(
        collect_rows(churn.churn_label_changes(spark, shop.write(tmp_path))),
        [
            ("A", "active", "churned", parse_datetime(LINE), parse_datetime(LINE)),
            ("B", "churned", "none", parse_datetime(BEFORE), None),
            ("E", "none", "active", None, new_snapshot),
            (
                "F",
                "churned",
                "active",
                parse_datetime("2020-02-01"),
                parse_datetime("2020-12-01"),
            ),
        ],
    )


def test_censored_buyer_is_at_risk_on_censoring_day(spark, tmp_path):
    shop = (
        make_empty_shop()
        .order("a1", "A", LINE)
        .order("a2", "A", LINE)
        .order("a3", "A", "2020-12-01")
    )
    shop.order("b1", "B", "2020-01-01 12:00").order("b2", "B", "2020-01-12 11:59")
    shop.order("c1", "C", "2020-12-21 12:00").order("c2", "C", None).order(
        "d1", "D", LINE
    )
    assert_same_rows(
        collect_rows(repeat_buying.repurchase_survival(spark, shop.write(tmp_path))),
        [(0, 4, 1, 0, 0.75), (10, 3, 1, 1, 0.5), (180, 1, 0, 1, 0.5)],
    )


def test_reconciliation_flags_one_cent_mismatch_and_missing_items_or_payments(
    spark, tmp_path
):
    shop = make_empty_shop().order(
        "even", "A", LINE, [("4", "1"), ("5", "1"), ("9", None)]
    )
    shop.order("cent", "B", LINE).order("no items", "C", LINE, [])
    shop.order("free", "D", LINE, [("0", "0")])
    payments = (
        ("even", 1, D(10)),
        ("even", 2, D(1)),
        ("cent", 1, D("10.99")),
        ("no items", 1, None),
    )
    shop.add(
        PAYMENTS,
        *((order_id, seq, None, 1, amount) for order_id, seq, amount in payments),
    )
    assert sorted(
        collect_rows(revenue.payment_reconciliation(spark, shop.write(tmp_path)))
    ) == [
        ("cent", 1, 1, 11, D("10.99"), D("-0.01")),
        ("free", 1, 0, 0, 0, 0),
        ("no items", 0, 1, 0, 0, 0),
    ]


def test_purchase_without_items_yields_zero_revenue_cohort_row(spark, tiny_dir):
    january = parse_datetime("2020-01-01")
    july = parse_datetime("2020-07-01")
    assert_same_rows(
        sorted(collect_rows(cohorts.cohort_revenue(spark, tiny_dir))),
        [
            (january, 0, 3, D("68.50"), D("68.50"), 68.5 / 3),
            (january, 1, 3, D("8.00"), D("76.50"), 25.5),
            (january, 10, 3, D("0.00"), D("76.50"), 25.5),
            (january, 11, 3, D("45.00"), D("121.50"), 40.5),
            (july, 0, 2, D("22.00"), D("22.00"), 11.0),
        ],
        ordered=True,
    )


def test_profile_cohort_state_and_payment_include_purchases_without_items(
    spark, tmp_path
):
    shop = make_empty_shop().order(
        "o1", "A", BEFORE, state="SP", payments=["voucher"] * 3
    )
    shop.order("o2", "A", "2020-12-01", [], state="RJ", payments=["slip", None])
    shop.order("o3", "A", "2020-12-01", [], state="MG", payments=[None])
    shop.order("o4", "A", None, [], state="BA").order("o0", "A", "2020-02-29", [])
    profile_df = rfm.customer_profile(spark, shop.write(tmp_path))
    assert collect_rows(profile_df) == [
        ("A", 1, 11, 180, 1, "lost", parse_datetime("2020-02-01"), "MG", "slip")
    ]


def test_foreign_key_check_accepts_invalid_but_not_malformed_parents(spark, tmp_path):
    # Synthetic invalid records.
    shop = make_tiny_shop().csv_file(
        "x_orders_dataset.csv", "faulty,,,never,,,,", "malformed,c-o1"
    )
    payments = [
        f"{order_id},1,,,"
        for order_id in ("o1", "faulty", "NA", "malformed", "O1", "O1")
    ]
    shop.csv_file("x_order_payments_dataset.csv", *payments)
    violations_df = checks.foreign_key_check(spark, shop.write(tmp_path)).orderBy(
        "record_id"
    )
    assert collect_rows(violations_df.drop("record_id")) == [
        ("order_payments", "order_id", key) for key in ("malformed", "O1", "O1")
    ]


def test_uncastable_key_is_not_a_null_violation_and_length_counts_code_points(
    spark, tmp_path
):
    # Synthetic invalid records.
    shop = Tables().csv_file(
        "x_sellers_dataset.csv", "NA,2147483648,a,SP ", "s,2147483647,a,📦📦"
    )
    payments = "o,first,,,99999999.995", "o,,,,99999999.994", "malformed"
    shop.csv_file("x_order_payments_dataset.csv", *payments)
    report_df = checks.column_rule_check(spark, shop.write(tmp_path))
    assert report_df.count() == 40
    assert sorted(collect_rows(report_df.filter("n_bad > 0").drop("table_name"))) == [
        ("payment_sequential", "not_null", 1),
        ("payment_sequential", "type", 1),
        ("payment_value", "type", 1),
        ("seller_id", "not_null", 1),
        ("seller_state", "length", 1),
        ("seller_zip_code_prefix", "type", 1),
    ]
