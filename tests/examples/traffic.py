from math import log

from tests.rows import day, days, hit

INPUTS = {
    "devices": [(1, "Fox"), (1, "Fox"), (2, "Owl"), (3, None)],
    "web_events": [
        hit(1, "01-01"),
        hit(1, "01-30", url="/x"),
        hit(1, "01-31", url="/y", device=2, received="02-01"),
        hit(None, "01-31"),
        hit(2, "01-30", host="b.test", device=3),
        hit(2, "02-01", host="b.test", device=3, received="02-01"),
        hit(3, None, host=None),
    ],
}


def january_dates(first, last):
    return [day(f"01-{day_of_month:02}") for day_of_month in range(first, last + 1)]


JAN_1, JAN_30, JAN_31, FEB_1 = days("01-01 01-30 01-31 02-01")
DAILY_HITS = {JAN_1: 1, JAN_30: 2, JAN_31: 1, FEB_1: 1}

EXPECTED = {
    "browser_share_by_host": [("a.test", "Fox", 3, 0.75), ("a.test", "Owl", 1, 0.25)],
    "browser_mix_drift": [
        ("a.test", JAN_1, 1, log(4 / 3)),
        ("a.test", JAN_30, 1, log(4 / 3)),
        ("a.test", JAN_31, 2, (log(2 / 3) + log(2)) / 2),
    ],
    "url_entropy_by_host": [("a.test", 4, 3, 1.5), ("b.test", 2, 1, 0.0)],
    "users_cumulated_load": [
        ("1", [JAN_31, JAN_30, JAN_1], FEB_1),
        ("2", [FEB_1, JAN_30], FEB_1),
    ],
    "user_devices_cumulated_load": [
        ("1", "Fox", [JAN_1, JAN_30], JAN_31),
        ("1", "Owl", [JAN_31], JAN_31),
    ],
    "users_cumulated_backfill": [
        *(("1", [JAN_1], date) for date in january_dates(1, 29)),
        ("1", [JAN_30, JAN_1], JAN_30),
        *(("1", [JAN_31, JAN_30, JAN_1], date) for date in (JAN_31, FEB_1)),
        *(("2", [JAN_30], date) for date in (JAN_30, JAN_31)),
        ("2", [FEB_1, JAN_30], FEB_1),
    ],
    "user_devices_cumulated_backfill": [
        *(("1", "Fox", [JAN_1], date) for date in january_dates(1, 29)),
        *(("1", "Fox", [JAN_1, JAN_30], date) for date in (JAN_30, JAN_31)),
        ("1", "Owl", [JAN_31], JAN_31),
    ],
    "hosts_cumulated_backfill": [
        *(("a.test", [JAN_1], date) for date in january_dates(1, 29)),
        ("a.test", [JAN_1, JAN_30], JAN_30),
        *(("a.test", [JAN_1, JAN_30, JAN_31], date) for date in (JAN_31, FEB_1)),
        *(("b.test", [JAN_30], date) for date in (JAN_30, JAN_31)),
        ("b.test", [JAN_30, FEB_1], FEB_1),
    ],
    "hosts_table_reset_and_reload": [
        (1, "created", True, 0),
        (2, "loaded", True, 4),
        (3, "emptied", True, 0),
        (4, "reloaded", True, 2),
        (5, "dropped", False, None),
    ],
    "late_events_repair": [("a.test", JAN_31, 1, 2, 0, 1)],
    "metric_array_length_audit": [(JAN_1, 31, 2), (FEB_1, 3, 1)],
    "site_hits_daily_rollup": [
        ("site_hits", date, DAILY_HITS.get(date, 0))
        for date in january_dates(1, 31) + days("02-01 02-02 02-03")
    ],
    "site_hits_monthly_totals": [
        ("site_hits", JAN_1, [1, *[0] * 28, 2, 1]),
        ("site_hits", FEB_1, [1, 0, 0]),
    ],
    "activity_nightly_run": [
        (JAN_31, "web_events_by_day", 3, 4),
        (JAN_31, "users_cumulated", 2, 3),
        (JAN_31, "user_devices_cumulated", 1, 2),
        (JAN_31, "hosts_cumulated", 2, 3),
        (JAN_31, "long_array_metrics", 2, 3),
        (JAN_31, "host_activity_reduced", 2, 4),
        (FEB_1, "web_events_by_day", 4, 6),
        (FEB_1, "users_cumulated", 2, 5),
        (FEB_1, "user_devices_cumulated", 2, 3),
        (FEB_1, "hosts_cumulated", 2, 5),
        (FEB_1, "long_array_metrics", 3, 5),
        (FEB_1, "host_activity_reduced", 3, 6),
    ],
    "date_lists_late_replay": [
        ("users_cumulated", "1", None, None, [JAN_31], 2, 3, 4),
        ("user_devices_cumulated", "1", "Owl", None, [JAN_31], 0, 1, 4),
        ("hosts_cumulated", None, None, "a.test", [JAN_31], 2, 3, 4),
    ],
    "activity_tables_rewind": [
        ("loaded", "user_devices_cumulated", FEB_1, 6, 9),
        ("loaded", "long_array_metrics", FEB_1, 3, 63),
        ("rewound", "user_devices_cumulated", JAN_30, 2, 3),
        ("rewound", "long_array_metrics", JAN_30, 2, 60),
        ("emptied", "user_devices_cumulated", None, 0, 0),
        ("emptied", "long_array_metrics", None, 0, 0),
        ("reloaded", "user_devices_cumulated", day("01-29"), 1, 1),
        ("reloaded", "long_array_metrics", day("01-29"), 1, 29),
    ],
    "user_activity_bitmap": [
        ("1", 0xC0000002, "11" + "0" * 28 + "10", 0x80000004, True, True),
        ("2", 0x40000000, "01" + "0" * 30, 0x80000000, True, False),
    ],
    "user_devices_datelist_int": [
        ("1", "Fox", 0x20000001, "001" + "0" * 28 + "1"),
        ("1", "Owl", 0x40000000, "01" + "0" * 30),
    ],
    "user_devices_datelist_map": [
        ("1", [("Fox", [JAN_1, JAN_30]), ("Owl", [JAN_31])], JAN_31)
    ],
    "rolling_active_users": [
        (JAN_1, 1, 1, 1, 1),
        *((date, 0, 1, 1, 1) for date in january_dates(2, 7)),
        *((date, 0, 0, 1, 1) for date in january_dates(8, 29)),
        (JAN_30, 2, 2, 2, 2),
        (JAN_31, 1, 2, 2, 2),
    ],
    "user_activity_runs": [
        ("1", 0, True, JAN_1, JAN_1),
        ("1", 1, False, *days("01-02 01-29")),
        ("1", 2, True, JAN_30, JAN_31),
        ("2", 0, True, JAN_30, JAN_30),
        ("2", 1, False, JAN_31, JAN_31),
    ],
    "user_growth_accounting": [
        (JAN_1, 1, 0, 0, 0, 1),
        (day("01-02"), 0, 0, 0, 1, 0),
        *((date, 0, 0, 0, 0, 0) for date in january_dates(3, 29)),
        (JAN_30, 1, 0, 1, 0, 2),
        (JAN_31, 0, 1, 0, 1, 1),
    ],
    "user_retention_cohorts": [
        (JAN_1, JAN_1, 0, 1, 1, 1.0),
        (JAN_1, JAN_30, 29, 1, 1, 1.0),
        (JAN_1, JAN_31, 30, 1, 1, 1.0),
        (JAN_30, JAN_30, 0, 1, 1, 1.0),
    ],
    "activity_day_information_gain": [
        (JAN_1, 1, 1, 1.0, 1),
        *((date, 0, 0, 0.0, date.day) for date in january_dates(2, 29)),
        (JAN_30, 2, 1, 0.0, 30),
    ],
}
