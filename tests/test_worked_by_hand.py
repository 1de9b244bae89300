"""Tests for reliability jobs on small inputs, using hand-computed results instead of a reference implementation."""

from datetime import date, datetime, timedelta

from emberline.plans.inspections.survival import device_service_survival
from emberline.plans.reliability.backlog import open_backlog_by_month
from emberline.plans.reliability.patterns import deficiency_spikes
from emberline.plans.reliability.products import model_failure_attribution
from emberline.plans.reliability.rates import failure_rate_rollup, failure_rate_trend
from tests.comparison import assert_same_rows, collect_rows
from tests.fleets import write_tables

day = datetime.fromisoformat


def make_deficiency_row(
    deficiency_id,
    updated_at="2020-01-01",
    device_type="Horn",
    status="open",
    building=10,
    tenant=1,
):
    return (
        deficiency_id,
        tenant,
        building,
        device_type,
        None,
        status,
        updated_at and day(updated_at),
    )


def test_rollup_counts_distinct_ids_at_each_level(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        inspections=[(1, 1, 10, None), (2, 1, 11, None), (3, None, 11, None)],
        devices=[
            (*ids, "horns", None, None) for ids in [(1, 1), (1, 2), (2, 1), (3, 3)]
        ],
        deficiencies=[
            *[make_deficiency_row(1)] * 2,
            make_deficiency_row(2, device_type="Battery"),
            make_deficiency_row(3, device_type=None),
        ],
    )
    expected = [
        ("detail", 1, 10, "horn", 1, 2, 50.0),
        ("detail", 1, 10, "battery", 1, 0, None),
        ("detail", 1, 11, "horn", 0, 1, 0.0),
        ("building", 1, 10, None, 2, 2, 100.0),
        ("building", 1, 11, None, 0, 1, 0.0),
        ("customer", 1, None, None, 2, 2, 100.0),
        ("type", None, None, "horn", 1, 2, 50.0),
        ("type", None, None, "battery", 1, 0, None),
        ("total", None, None, None, 2, 2, 100.0),
    ]
    assert_same_rows(collect_rows(failure_rate_rollup(spark, tables)), expected)


def test_trend_uses_trailing_twelve_month_window(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        customers=[(1, "Acme")],
        inspections=[(1, 1, 10, day("2018-03-31")), (2, 1, 10, day("2019-02-01"))],
        devices=[
            (*ids, "horns", None, None)
            for ids in [(1, 1), (2, 1), (3, 1), (4, 1), (1, 2), (5, 2)]
        ],
        deficiencies=[
            make_deficiency_row(1, "2018-02-28"),
            make_deficiency_row(2, "2019-01-15"),
            make_deficiency_row(2, "2019-03-01"),
        ],
    )
    metrics_by_month = {
        str(row[1])[:7]: row[2:]
        for row in collect_rows(failure_rate_trend(spark, tables))
    }
    expected = {
        "2019-01": (2, 4, 50.0, None),
        "2019-02": (1, 5, 20.0, None),
        "2019-03": (1, 2, 50.0, None),
        "2020-01": (1, 2, 50.0, 50.0),
        "2020-02": (1, 0, None, 20.0),
        "2020-03": (0, 0, None, 50.0),
        "2024-05": (0, 0, None, None),
    }
    assert len(metrics_by_month) == 65
    assert {month: metrics_by_month[month] for month in expected} == expected


def test_backlog_uses_latest_status_per_month(spark, tmp_path):
    status_updates = [
        (1, "2018-06-01", None),
        (1, "2019-02-10", " Resolved"),
        (1, "2019-04-01", "open"),
        (2, "2019-01-31T23:59:59", "quoted"),
        (3, "2019-02-01", "open"),  # closed within the same month
        (3, "2019-02-20", "dismissed"),
        (4, "2019-03-05", "open"),  # closed at the same timestamp
        (4, "2019-03-05", "resolved"),
        (5, None, "open"),
    ]
    rows = [
        make_deficiency_row(deficiency_id, updated_at, status=status)
        for deficiency_id, updated_at, status in status_updates
    ]
    tables = write_tables(tmp_path, customers=[(1, "Acme")], deficiencies=rows)
    backlog = sorted(collect_rows(open_backlog_by_month(spark, tables)))
    assert [row[2:] for row in backlog] == [
        (2, 1, 0),
        (1, 0, 1),
        (1, 0, 0),
        (2, 1, 0),
        *[(2, 0, 0)] * 61,
    ]


def test_survival_distinguishes_removed_from_censored_devices(spark, tmp_path):
    inspection_dates = {
        1: "2018-01-01",
        2: "2019-01-01",
        3: "2021-01-01",
        4: "2023-01-01",
    }
    inspections_by_device = {1: [1], 2: [1, 2], 3: [3], 4: [1, 4], 5: [3, 4]}
    tables = write_tables(
        tmp_path,
        inspections=[
            (inspection_id, 1, 10, day(inspected_at))
            for inspection_id, inspected_at in inspection_dates.items()
        ],
        devices=[
            (device_id, inspection_id, "horns", None, None)
            for device_id, inspection_ids in inspections_by_device.items()
            for inspection_id in inspection_ids
        ],
    )
    # Device 3 was last seen exactly 730 days before the end, so it is censored rather than removed.
    expected = [
        ("horn", 0, 5, 1, 1, 4 / 5),
        ("horn", 1, 3, 1, 0, 8 / 15),
        ("horn", 2, 2, 0, 1, 8 / 15),
    ]
    assert_same_rows(
        collect_rows(device_service_survival(spark, tables)),
        [*expected, ("horn", 5, 1, 0, 1, 8 / 15)],
    )


def test_attribution_allocates_failure_across_devices_in_building(spark, tmp_path):
    devices = [
        (1, 1, "A"),
        (2, 1, "A"),
        (3, 1, "A"),
        (4, 1, "B"),
        (5, 2, "B"),
        (6, 1, None),
    ]
    tables = write_tables(
        tmp_path,
        inspections=[(1, 1, 10, None), (2, 1, 11, None)],
        devices=[
            (device_id, inspection_id, "horns", "M", model)
            for device_id, inspection_id, model in devices
        ],
        deficiencies=[
            make_deficiency_row(1),
            make_deficiency_row(2, building=11),
            make_deficiency_row(3, building=12),
        ],
        deficiency_stages=[
            (1, "Bent", "a"),
            (1, "Bent", "b"),
            (1, "Wet", None),
            (2, "Bent", None),
            (3, "Bent", None),
        ],
    )
    expected = [
        ("A", "Bent", 0.75, 3, 25.0),
        ("A", "Wet", 0.75, 3, 25.0),
        ("B", "Bent", 1.25, 2, 62.5),
    ]
    expected.append(("B", "Wet", 0.25, 2, 12.5))
    assert_same_rows(
        collect_rows(model_failure_attribution(spark, tables)),
        [("horn", "M", *row) for row in expected],
    )


def test_spike_must_exceed_twice_the_trailing_twelve_week_mean(spark, tmp_path):
    first_monday = date(2020, 1, 6)
    # Week 11 has too little history, week 12 is exactly twice its baseline, and a count of two is never a spike.
    weeks = [
        week
        for week, count in {0: 12, 11: 12, 12: 4, 13: 3, 40: 2, 60: 3}.items()
        for _ in range(count)
    ]
    rows = [
        make_deficiency_row(i, str(first_monday + timedelta(weeks=week, days=i % 7)))
        for i, week in enumerate(weeks)
    ]
    later_update = make_deficiency_row(0, str(first_monday + timedelta(weeks=40)))
    spikes_df = deficiency_spikes(
        spark, write_tables(tmp_path, deficiencies=[*rows, later_update])
    )
    assert_same_rows(
        collect_rows(spikes_df),
        [("horn", date(2020, 4, 6), 3, 16 / 12), ("horn", date(2021, 3, 1), 3, 0.0)],
    )
