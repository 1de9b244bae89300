"""Tests for jobs that join the inspection database with the equipment register. All names are fictitious."""

from datetime import date, datetime

from emberline.period import Period
from emberline.plans.equipment import crosswalk
from emberline.plans.equipment.ageing import failure_rate_by_age
from emberline.plans.equipment.crosswalk import building_crosswalk
from tests.comparison import assert_same_rows, collect_rows
from tests.fleets import write_tables


def unit(device_key, model=None, created=None):
    return f"d/{device_key}", "1", None, "batteries", None, None, model, None, created


def make_building_sources(folder, inspected, registered):
    """Write one customer's buildings to both sources, given as (name, string of one-letter models) pairs."""
    inspected_models, registered_models = (
        [
            (building_id, model)
            for building_id, (_, models) in enumerate(buildings)
            for model in [*models, None]
        ]
        for buildings in (inspected, registered)
    )
    return write_tables(
        folder,
        customers=[(1, "Acme")],
        tenants=[("1", " ACME ")],
        buildings=[
            (building_id, name) for building_id, (name, _) in enumerate(inspected)
        ],
        inspections=[
            (building_id, 1, building_id, None) for building_id in range(len(inspected))
        ],
        devices=[
            (0, building_id, None, None, model)
            for building_id, model in inspected_models
        ],
        v_buildings=[
            (f"b/{building_id}", str(building_id), "buildings", name)
            for building_id, (name, _) in enumerate(registered)
        ],
        v_devices=[
            unit(f"{building_id}{model}", model)
            for building_id, model in registered_models
        ],
        owns=[
            (f"b/{building_id}", f"d/{building_id}{model}")
            for building_id, model in registered_models
        ],
    )


def test_crosswalk_keeps_mutual_best_matches_by_edit_distance_then_model_overlap(
    spark, tmp_path
):
    inspected = [("Depot", "AB"), ("Depot", "C"), ("Mill", "A"), ("Mall", "Z")]
    inspected += [("Café 🏢", ""), (" ", "A"), ("Bay", "")]
    registered = [
        ("depot ", "CD"),
        ("Depot", "ABC"),
        ("Mill", "Z"),
        ("Cafe 1", ""),
        ("", "A"),
        ("Bay 12", ""),
    ]
    unmatched = (None, None, None)
    expected = [
        ("b/1", 0, 2 / 3),
        ("b/0", 0, 0.5),
        ("b/2", 0, 0.0),
        unmatched,
        ("b/3", 2, 0.0),
        unmatched,
        unmatched,
    ]
    result_df = building_crosswalk(
        spark, make_building_sources(tmp_path, inspected, registered)
    )
    assert_same_rows(
        collect_rows(result_df),
        [(building_id, *match) for building_id, match in enumerate(expected)],
    )


def test_crosswalk_avoids_quadratic_pairs_for_identical_buildings(
    spark, tmp_path, monkeypatch
):
    pair_counts = []
    original_jaccard = crosswalk.jaccard

    def jaccard_spy(pairs, members):
        pair_counts.append(pairs.count())
        return original_jaccard(pairs, members)

    monkeypatch.setattr(crosswalk, "jaccard", jaccard_spy)
    result_df = building_crosswalk(
        spark,
        make_building_sources(
            tmp_path, [("Store", "AB")] * 500, [("Store", "AB")] * 500
        ),
    )
    assert collect_rows(result_df.dropna()) == [(0, "b/0", 0, 1.0)]
    assert (result_df.count(), pair_counts) == (500, [1])


def test_deficiency_is_allocated_across_devices_in_service_when_raised(spark, tmp_path):
    devices = [
        unit(device_id, created=f"{year}-05-01")
        for device_id, year in enumerate([2010, 2010, 2010, 2019, 2021])
    ]
    deficiency_years = [
        (1, 2018),
        (1, 2019),
        (2, 2019),
        (2, 2020),
        (3, 2020),
        (4, 2020),
    ]
    tables = write_tables(
        tmp_path,
        customers=[(1, "Acme")],
        tenants=[("1", "ACME ")],
        buildings=[(1, "HQ")],
        v_buildings=[("b/1", "1", "buildings", " hq")],
        v_devices=devices,
        owns=[("b/1", row[0]) for row in devices],
        deficiencies=[
            (deficiency_id, 1, 1, "Battery", None, None, datetime(year, 2, 1))
            for deficiency_id, year in deficiency_years
        ],
    )
    # The period ends halfway through the leap year 2020.
    result_df = failure_rate_by_age(
        spark, tables, period=Period(date(2019, 1, 1), date(2020, 7, 2))
    )
    expected = [
        ("battery", 1, 0.5, 0.5, 100.0),
        ("battery", 9, 3.0, 1.0, 100 / 3),
        ("battery", 10, 1.5, 1.5, 100.0),
    ]
    assert_same_rows(collect_rows(result_df), expected)
