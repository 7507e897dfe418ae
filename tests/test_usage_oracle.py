"""Usage, profile and movement jobs agree with their SQL statements."""

import pytest

from towerline.plans import mobility, mobility_sql, usage, usage_sql
from tests.oracle import assert_same

CASES = [
    (usage, "usage_rollup", usage_sql.USAGE_ROLLUP_SQL),
    (usage, "cohort_join", usage_sql.COHORT_JOIN_SQL),
    (usage, "partition_manifest", usage_sql.PARTITION_MANIFEST_SQL),
    (usage, "partition_scan", usage_sql.PARTITION_SCAN_SQL),
    (usage, "extract_cohort_usage", usage_sql.EXTRACT_COHORT_USAGE_SQL),
    (usage, "subscriber_daily_traffic", usage_sql.SUBSCRIBER_DAILY_TRAFFIC_SQL),
    (usage, "site_traffic_daily", usage_sql.SITE_TRAFFIC_DAILY_SQL),
    (usage, "top_sites_per_subscriber", usage_sql.TOP_SITES_PER_SUBSCRIBER_SQL),
    (usage, "usage_sessions", usage_sql.USAGE_SESSIONS_SQL),
    (usage, "clean_usage", usage_sql.CLEAN_USAGE_SQL),
    (mobility, "subscriber_features", usage_sql.SUBSCRIBER_FEATURES_SQL),
    (usage, "usage_dedupe", usage_sql.USAGE_DEDUPE_SQL),
    (usage, "late_usage_rows", usage_sql.LATE_USAGE_ROWS_SQL),
    (usage, "usage_quality_report", usage_sql.USAGE_QUALITY_REPORT_SQL),
    (usage, "hourly_url_type_mix", usage_sql.HOURLY_URL_TYPE_MIX_SQL),
    (mobility, "cohort_coverage", usage_sql.COHORT_COVERAGE_SQL),
    (mobility, "conform_profiles", usage_sql.CONFORM_PROFILES_SQL),
    (mobility, "profile_conflicts", usage_sql.PROFILE_CONFLICTS_SQL),
    (mobility, "profile_summary", usage_sql.PROFILE_SUMMARY_SQL),
    (mobility, "usage_by_profile", usage_sql.USAGE_BY_PROFILE_SQL),
    (mobility, "tags_by_profile", usage_sql.TAGS_BY_PROFILE_SQL),
    (mobility, "station_hourly_load", mobility_sql.STATION_HOURLY_LOAD_SQL),
    (mobility, "od_flows", mobility_sql.OD_FLOWS_SQL),
    (mobility, "stay_points", mobility_sql.STAY_POINTS_SQL),
    (mobility, "home_work_stations", mobility_sql.HOME_WORK_STATIONS_SQL),
    (mobility, "duplicate_pings", mobility_sql.DUPLICATE_PINGS_SQL),
    (mobility, "ping_volume_outliers", mobility_sql.PING_VOLUME_OUTLIERS_SQL),
    (mobility, "radius_of_gyration", mobility_sql.RADIUS_OF_GYRATION_SQL),
    (mobility, "daily_travel_distance", mobility_sql.DAILY_TRAVEL_DISTANCE_SQL),
    (mobility, "traffic_by_place_category", mobility_sql.TRAFFIC_BY_PLACE_CATEGORY_SQL),
    (mobility, "profile_rejects", usage_sql.PROFILE_REJECTS_SQL),
    (usage, "manifest_rejects", usage_sql.MANIFEST_REJECTS_SQL),
    (usage, "load_gaps", usage_sql.LOAD_GAPS_SQL),
    (mobility, "site_audience", usage_sql.SITE_AUDIENCE_SQL),
    (mobility, "commute_flows", mobility_sql.COMMUTE_FLOWS_SQL),
    (mobility, "category_flow_matrix", mobility_sql.CATEGORY_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,statement", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name, statement):
    base = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, base), statement, base)


def test_clean_usage_accounts_for_every_row(spark, tmp_path):
    # Made-up records: a repeat from another load, and one row for each reason to set it aside.
    good = ("s", "2016-07-01 10:00:00", "2016-07-01 10:05:00", "u", "t", " Host.test ", "x", 1, 2, "20160701", "01")
    rows = [good, ("s", "2016-07-01T10:00:00", *good[2:5], "host.test", *good[6:9], "20160702", "02"), (None, *good[1:]),
            ("s", "soon", *good[2:]), ("s", good[1], "2016-02-30 00:00:00", *good[3:]), ("s", good[1], "2016-07-01 09:00:00", *good[3:])]
    table = spark.createDataFrame(rows, "mdn string, starttime string, endtime string, destinationurl string, url_type string, "
                                        "host string, site string, download_bytes bigint, upload_bytes bigint, datelabel string, loadstamp string")
    for _ in range(2):
        usage.write_clean_usage(spark, table, "default.clean_usage_test", str(tmp_path))
        assert [(r.mdn, r.host) for r in spark.table("default.clean_usage_test").collect()] == [("s", "host.test")]
        assert spark.read.parquet(f"{tmp_path}/report").first() == (6, 1, 1, 4)
    reasons = spark.read.parquet(f"{tmp_path}/set_aside").select("reason").collect()
    assert sorted(r.reason for r in reasons) == ["endtime", "mdn", "order", "starttime"]
    spark.sql("DROP TABLE default.clean_usage_test")
