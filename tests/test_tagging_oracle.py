"""The tagging jobs agree with the plain-SQL statement of the rules."""

import pytest

from towerline.plans import tagging
from towerline.plans import tagging_sql as sql
from tests.oracle import assert_same

CASES = [
    ("cell_resolution", sql.CELL_RESOLUTION_SQL),
    ("ping_steps", sql.PING_STEPS_SQL),
    ("ping_categories", sql.PING_CATEGORIES_SQL),
    ("daily_leave_return", sql.DAILY_LEAVE_RETURN_SQL),
    ("average_leave_return", sql.AVERAGE_LEAVE_RETURN_SQL),
    ("daily_dwell", sql.DAILY_DWELL_SQL),
    ("category_dwell", sql.CATEGORY_DWELL_SQL),
    ("location_signature", sql.LOCATION_SIGNATURE_SQL),
    ("category_time_share", sql.CATEGORY_TIME_SHARE_SQL),
    ("mobility_tags", sql.MOBILITY_TAGS_SQL),
    ("mobility_tags_guess", sql.MOBILITY_TAGS_GUESS_SQL),
    ("mobility_tags_full_month", sql.MOBILITY_TAGS_FULL_MONTH_SQL),
    ("merge_mobility_tags", sql.MOBILITY_TAGS_SQL),
    ("tagging_match_report", sql.TAGGING_MATCH_REPORT_SQL),
    ("distinct_subscribers", sql.DISTINCT_SUBSCRIBERS_SQL),
    ("catalog_conflicts", sql.CATALOG_CONFLICTS_SQL),
    ("unknown_station_report", sql.UNKNOWN_STATION_REPORT_SQL),
    ("tag_stability", sql.TAG_STABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, statement):
    base = f"{data_root}/{folder}"
    assert_same(getattr(tagging, name)(spark, base), statement, base)


@pytest.mark.parametrize("chunk_seconds", [60, 86400])
def test_chunk_size_does_not_matter(spark, data_root, chunk_seconds):
    from towerline.operators.calendar import sample_calendar
    from towerline.operators.sequence import sequence_pings
    from towerline.sources.tables import Tables
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    got = sequence_pings(t.pings, t.cell_catalog, t.category_weights, chunk_seconds).select(
        "prod_inst_num_first_enc", "ping_order", "start_time", "base_station", "sector",
        "bs_cat_seq", "bs_weight_mul", "defaulted")
    assert_same(got, sql.PING_CATEGORIES_SQL, base)
    assert sample_calendar(spark).count() == 4
