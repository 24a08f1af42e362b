"""Tests for the main reports against hand-calculated results on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    customer,
    bind_test_dates,
    make_order_line,
    make_input_dir,
    product,
    read_part_files,
    tuples,
)
from tillwise.functions.segments import SegmentThresholds
from tillwise.plans.retention.campaigns import campaign_targets, win_back_offers
from tillwise.plans.retention.rfm import customer_rfm_segments, segment_summary
from tillwise.plans.sales.orders import dataset_overview
from tillwise.plans.sales.products import category_revenue, top_products
from tillwise.plans.sales.trends import monthly_revenue_trend


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return make_input_dir(
        tmp_path_factory.mktemp("shop"),
        customers=[
            customer(1, "Ada", "Stone"),
            customer(2, "Bo", "O'Neil"),
            customer(3, "Cy", "Park"),
            customer(4, "Cy", "Park"),
            customer(5, "Zoë", "Ruiz, Jr."),
            customer(6, "Eli", "Moss"),
        ],
        products=[
            product(1, "Trail Flask", "Outdoor", "50.00"),
            product(2, "Trail Flask", "Kitchen", "20.00"),
            product(3, "Oak Tray", "Kitchen", "10.00"),
            product(4, "Spare Peg", "Outdoor", "1.99"),
        ],
        order_lines=[
            make_order_line(1, 1001, 1, 1, 1, "50.00", "2023-12-31"),
            make_order_line(2, 1001, 1, 3, 5, "10.00", "2023-12-31"),
            make_order_line(3, 1002, 1, 1, 1, "50.00", "2024-01-01"),
            make_order_line(4, 1003, 1, 1, 1, "50.00", "2024-01-10"),
            make_order_line(5, 1004, 1, 1, 1, "50.00", "2024-01-20"),
            make_order_line(6, 1005, 1, 1, 1, "50.00", "2024-01-31"),
            make_order_line(7, 1006, 2, 2, 1, "19.50", "2024-03-15"),
            make_order_line(8, 1007, 2, 2, 2, "19.00", "2024-04-15"),
            make_order_line(9, 1008, 2, 3, 1, "9.99", "2024-05-01"),
            make_order_line(10, 1009, 3, 2, 2, "20.00", "2024-03-01"),
            make_order_line(11, 1010, 4, 3, 4, "10.00", "2024-03-02"),
            make_order_line(12, 1011, 5, 3, 3, "9.50", "2024-06-29"),
            make_order_line(13, 1012, 5, 3, -1, "9.50", "2024-06-30"),
        ],
    )


def format_rows(df):
    return [" | ".join(map(str, row)) for row in tuples(df)]


def test_monthly_trend_export(spark, shop_dir, output_dir):
    monthly_revenue_trend(spark, shop_dir, output_dir=output_dir)
    assert read_part_files(
        f"{output_dir}/reports/monthly_revenue_trend"
    ).splitlines() == [
        "order_month,total_orders,total_revenue",
        "2023-12,1,100.00",
        "2024-01,4,200.00",
        "2024-03,3,99.50",
        "2024-04,1,38.00",
        "2024-05,1,9.99",
        "2024-06,2,19.00",
    ]


def test_segment_export_overwrites_previous_output(
    spark, shop_dir, small_dir, output_dir
):
    bind_test_dates(customer_rfm_segments)(spark, small_dir, output_dir=output_dir)
    bind_test_dates(customer_rfm_segments)(spark, shop_dir, output_dir=output_dir)
    assert read_part_files(f"{output_dir}/reports/customer_rfm_segments").splitlines()[
        1:
    ] == [
        "1,Ada Stone,151,5,300.00,VIP",
        "2,Bo O'Neil,60,3,67.49,Loyal",
        "3,Cy Park,121,1,40.00,Churned",
        "4,Cy Park,120,1,40.00,At Risk",
        '5,"Zoë Ruiz, Jr.",0,2,19.00,New / Low Engagement',
    ]


def test_segments_as_of_today_with_custom_thresholds(spark, shop_dir):
    thresholds = SegmentThresholds(vip_orders=3, vip_spend=Decimal("67.49"))
    segments = customer_rfm_segments(spark, shop_dir, thresholds=thresholds).collect()
    assert [row.customer_segment for row in segments] == ["VIP"] * 2 + ["Churned"] * 3
    assert segments[-1].recency_days == (date.today() - date(2024, 6, 30)).days


def test_top_products_groups_by_product_id(spark, shop_dir):
    assert format_rows(top_products(spark, shop_dir)) == [
        "1 | Trail Flask | Outdoor | 5 | 250.00",
        "3 | Oak Tray | Kitchen | 12 | 118.99",
        "2 | Trail Flask | Kitchen | 5 | 97.50",
    ]


def test_category_revenue_percentages(spark, shop_dir):
    assert format_rows(category_revenue(spark, shop_dir)) == [
        "Outdoor | 5 | 250.00 | 53.59",
        "Kitchen | 17 | 216.49 | 46.41",
    ]


def test_segment_percentages_include_customers_without_orders(spark, shop_dir):
    percentages = [
        row.customer_pct
        for row in bind_test_dates(segment_summary)(spark, shop_dir).collect()
    ]
    assert percentages == [Decimal("16.67")] * 5


def test_overview(spark, shop_dir):
    overview = format_rows(dataset_overview(spark, shop_dir))
    assert overview == ["6 | 4 | 13 | 12 | 2023-12-31 | 2024-06-30 | 466.49"]


def test_campaign_targets_filters_by_segment(spark, shop_dir):
    targets = bind_test_dates(campaign_targets)(
        spark, shop_dir, segments=["Churned", "Loyal"]
    )
    assert format_rows(targets.select("customer_id", "action")) == [
        "2 | upsell",
        "3 | win_back",
    ]
    with pytest.raises(ValueError, match="Lapsed"):
        bind_test_dates(campaign_targets)(spark, shop_dir, segments=["Lapsed"])


def test_win_back_includes_inactive_vip(spark, shop_dir):
    assert sorted(format_rows(bind_test_dates(win_back_offers)(spark, shop_dir))) == [
        "1 | 151 | True | Outdoor | None",
        "3 | 121 | False | Kitchen | 3",
    ]
