from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.functions.dates import (
    parse_creation_year,
    date_slice,
    parse_timestamp,
    week_start,
)
from emberline.functions.device_types import (
    normalize_type_mode,
    normalize_type_rate,
    singularize_type,
)
from emberline.functions.missing import fill_null_struct, empty_to_null
from emberline.functions.status import is_closed
from emberline.functions.text import (
    normalize_unaccented,
    keep_alphanumeric,
    word_bigrams,
    words,
)
from emberline.period import Period, add_months


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``value`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
            == cases
        )

    return assert_cases


SHARED_LABEL_CASES = {
    "Fire Dept. Connection": "firedeptconnection",
    "Main Fire Dept. Connection": "mainfiredept.connection",
    "Misc. Device": "misc.device",
    "Smoke\tDetector": "smoke\tdetector",
    ".": "",
    " .": ".",
    " / ": "",
    None: None,
}


def test_normalize_type_rate_removes_all_slashes(check):
    check(
        normalize_type_rate("value"),
        {**SHARED_LABEL_CASES, "Horn / Strobe": "hornstrobe"},
    )


def test_normalize_type_mode_keeps_embedded_slashes(check):
    check(
        normalize_type_mode("value"),
        {**SHARED_LABEL_CASES, "Horn / Strobe": "horn/strobe"},
    )


def test_singularize_type(check):
    cases = {
        "batteries": "battery",
        "Batteries": "Batterie",
        "bypass": "bypa",
        "mainwaterflowswitches": "mainwaterflowswitch",
        "tamperswitches": "tamperswitch",
        "maintamperswitches": "maintamperswitche",
        "horns ": "horns ",
        None: None,
    }
    check(singularize_type("value"), cases)


def test_parse_creation_year_ignores_utc_offset(check):
    cases = {
        "2020-12-31T23:30:00-05:00": 2020,
        "2021-01-01T00:30:00+02:00": 2021,
        "2020-02-29 whatever": 2020,
        "0001-01-01": 1,
        "0000-01-01": None,
        "2021-02-30": None,
        "2020-1-1": None,
        " 2020-01-01": None,
        "junk": None,
    }
    check(parse_creation_year("value"), cases)


def test_parse_timestamp_strict_and_lenient(check):
    naive = "2020-12-31T23:30:00"
    with_offset = "2020-12-31T23:30:00-05:00"
    in_dst_gap = "2021-03-14T02:30:00"
    expected = datetime(2020, 12, 31, 23, 30)
    check(
        parse_timestamp("value", strict=True),
        {naive: expected, with_offset: None, naive + "\n": None, naive[:10]: None},
    )
    check(
        parse_timestamp("value"),
        {with_offset: expected, in_dst_gap: datetime(2021, 3, 14, 2, 30), "2020": None},
    )


def test_weeks_start_on_monday(check):
    cases = {
        datetime(2024, 1, 1): date(2024, 1, 1),
        datetime(2023, 12, 31, 23, 59): date(2023, 12, 25),
    }
    check(week_start("value"), cases, "timestamp_ntz")


def test_date_slice_assigns_boundary_timestamp_to_next_slice(check):
    period = Period(date(2020, 1, 31), date(2020, 3, 10))
    cases = {
        datetime(2020, 2, 28, 23, 59, 59, 999999): (
            0,
            date(2020, 1, 31),
            date(2020, 2, 29),
        ),
        datetime(2020, 2, 29): (1, date(2020, 2, 29), date(2020, 3, 10)),
    }
    check(date_slice("value", period, 1), cases, "timestamp_ntz")


@given(
    st.lists(
        st.dates(date(1990, 1, 1), date(2050, 1, 1)),
        min_size=2,
        max_size=2,
        unique=True,
    ),
    st.integers(1, 60),
)
def test_slices_cover_period_without_gaps_or_overlaps(bounds, months):
    period = Period(*sorted(bounds))
    slices = period.slices(months)
    assert (slices[0].start, slices[-1].end) == (period.start, period.run_date)
    assert all(earlier.end == later.start for earlier, later in pairwise(slices))
    assert all(
        time_slice.start
        == add_months(period.start, months * time_slice.slice_id)
        < time_slice.end
        for time_slice in slices
    )


def test_period_rejects_empty_range():
    with pytest.raises(ValueError, match="must lie before"):
        Period(date(2020, 1, 1), date(2020, 1, 1))


def test_is_closed(check):
    check(
        is_closed("value"),
        {
            " Resolved ": True,
            "DISMISSED": True,
            "resolved\t": False,
            "open": False,
            None: False,
        },
    )


def test_text_normalization(check):
    check(
        normalize_unaccented("value"),
        {
            "CAFE ": "cafe",
            "Café": "cafe",
            "Cafe\u0301": "cafe",
            "Việt": "viet",
            "a  b": "a  b",
        },
    )
    check(keep_alphanumeric("value"), {"Bolt & Cö. 2": "boltcö2", "-": ""})


def test_tokenization_and_bigrams(check):
    check(words("value"), {"Unit 3's CAFÉ-bar": ["unit", "s", "café", "bar"], "12": []})
    check(
        word_bigrams("value"),
        {("a", "b", "c"): ["a b", "b c"], ("a",): [], (): []},
        "array<string>",
    )


def test_missing_values(check):
    check(
        empty_to_null(F.col("value")),
        {(): None, ("a",): ["a"], None: None},
        "array<string>",
    )
    cases = {None: ("unknown", "unknown"), ("p", None): ("p", None)}
    check(
        fill_null_struct(F.col("value"), ["id", "make"]),
        cases,
        "struct<id: string, make: string>",
    )
