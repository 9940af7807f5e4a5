import os

import pytest

from emporium.plans import retail as rt
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("hot_score", rt.hot_score, rt.HOT_SCORE_SQL),
    ("opportunity_score", rt.opportunity_score, rt.OPPORTUNITY_SCORE_SQL),
    ("price_band", rt.price_band, rt.PRICE_BAND_SQL),
    ("monthly_growth", rt.monthly_growth, rt.MONTHLY_GROWTH_SQL),
    ("monthly_sales", rt.monthly_sales, rt.MONTHLY_SALES_SQL),
    ("product_performance", rt.product_performance, rt.PRODUCT_PERFORMANCE_SQL),
    ("product_rank_in_category", rt.product_rank_in_category, rt.PRODUCT_RANK_IN_CATEGORY_SQL),
    ("category_profit", rt.category_profit, rt.CATEGORY_PROFIT_SQL),
    ("repeat_rate_window", rt.repeat_rate_window, rt.REPEAT_RATE_WINDOW_SQL),
    ("rfm_ntile", rt.rfm_ntile, rt.RFM_NTILE_SQL),
    ("rfm_quantile", rt.rfm_quantile, rt.RFM_QUANTILE_SQL),
    ("rfm_segment_summary", rt.rfm_segment_summary, rt.RFM_SEGMENT_SUMMARY_SQL),
    ("enrich_users", rt.enrich_users, rt.ENRICH_USERS_SQL),
    ("channel_quality", rt.channel_quality, rt.CHANNEL_QUALITY_SQL),
    ("thin_margin_products", rt.thin_margin_products, rt.THIN_MARGIN_PRODUCTS_SQL),
    ("calendar_uplift", rt.calendar_uplift, rt.CALENDAR_UPLIFT_SQL),
    ("promotion_uplift", rt.promotion_uplift, rt.PROMOTION_UPLIFT_SQL),
    ("portfolio_concentration", rt.portfolio_concentration, rt.PORTFOLIO_CONCENTRATION_SQL),
    ("sales_measures", rt.sales_measures, rt.SALES_MEASURES_SQL),
    ("fixed_window_repeat", rt.fixed_window_repeat, rt.FIXED_WINDOW_REPEAT_SQL),
    ("catalog_measures", rt.catalog_measures, rt.CATALOG_MEASURES_SQL),
    ("customer_measures", rt.customer_measures, rt.CUSTOMER_MEASURES_SQL),
    ("prior_month_sales", rt.prior_month_sales, rt.PRIOR_MONTH_SALES_SQL),
    ("top_products_by_sales", rt.top_products_by_sales, rt.TOP_PRODUCTS_BY_SALES_SQL),
    ("top_products_by_opportunity", rt.top_products_by_opportunity, rt.TOP_PRODUCTS_BY_OPPORTUNITY_SQL),
    ("overview_actions", rt.overview_actions, rt.OVERVIEW_ACTIONS_SQL),
    ("product_actions", rt.product_actions, rt.PRODUCT_ACTIONS_SQL),
    ("segment_actions", rt.segment_actions, rt.SEGMENT_ACTIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, name, fn, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_same(fn(spark, root), duck(root), sql)
