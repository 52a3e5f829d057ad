import pytest

from gaugehouse.operators import encoding, missing, profile
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


@pytest.fixture
def listings(spark):
    rows = [
        (4, "b", 3),
        (1, "b", None),
        (2, None, 1),
        (5, None, 1),
        (3, "B", 2),
        (6, "", 2),
    ]
    return create_inline_table(spark, rows, "id int, name string, size int")


def test_only_nulls_count_as_missing(listings):
    mask = missing.null_mask(listings)
    assert collect_sorted_rows(missing.count_null_patterns(mask)) == [
        ("000", 0, 3),
        ("001", 1, 1),
        ("010", 1, 2),
    ]
    assert collect_sorted_rows(missing.count_nulls(mask)) == [
        ("id", 0),
        ("name", 2),
        ("size", 1),
    ]
    assert tuple(missing.compute_null_drop_impact(mask).first()) == pytest.approx(
        (50, 200 / 3)
    )
    assert collect_sorted_rows(missing.compute_null_drop_impact(mask.limit(0))) == [
        (None, None)
    ]


def test_drops_rows_or_columns_with_nulls(listings):
    assert [
        row[0] for row in collect_sorted_rows(missing.drop_null_rows(listings))
    ] == [3, 4, 6]
    assert [
        row[0] for row in collect_sorted_rows(missing.filter_rows_with_nulls(listings))
    ] == [1, 2, 5]
    assert missing.drop_null_columns(listings).columns == ["id"]


@pytest.mark.usefixtures("like_a_cluster")
def test_category_codes_follow_code_point_order(spark):
    names = ["b", None, "a", "B", "📦", "～", "b", ""]
    encoded = encoding.add_category_codes(
        create_inline_table(spark, list(enumerate(names)), "id int, name string"),
        "name",
        "code",
    )
    assert [row[2] for row in collect_sorted_rows(encoded)] == [3, -1, 2, 1, 5, 4, 3, 0]


def test_one_hot_encode_disambiguates_categories_differing_by_case(listings):
    encoded = encoding.one_hot_encode(listings, "name")
    assert encoded.columns[3:] == ["name_", "name_B", "name_b_2"]
    assert [row[3:] for row in collect_sorted_rows(encoded)][:3] == [
        (0, 0, 1),
        (0, 0, 0),
        (0, 1, 0),
    ]


def test_equal_values_share_a_quantile_bin(spark):
    sizes = create_inline_table(spark, [(1,), (2,), (2,), (3,), (None,)], "size int")
    binned = sizes.select("size", encoding.quantile_bin(sizes, "size", ["low", "high"]))
    assert [row[1] for row in collect_sorted_rows(binned)] == [
        None,
        "low",
        "low",
        "low",
        "high",
    ]


def test_profiles_include_all_null_columns(spark):
    df = create_inline_table(
        spark, [(1, None, None), (2, None, None)], "a int, b double, c string"
    )
    assert collect_sorted_rows(profile.schema_profile(df))[1] == (
        "b",
        2,
        "double",
        2,
        6,
        0,
        1,
    )
    assert collect_sorted_rows(profile.schema_profile(df.limit(0)))[0] == (
        "a",
        1,
        "int",
        0,
        0,
        0,
        0,
    )
    assert collect_sorted_rows(profile.table_shape(df)) == [
        row[:-1] for row in collect_sorted_rows(profile.schema_profile(df))
    ]
    assert collect_sorted_rows(profile.describe_numeric(df))[1] == ("b", 0, *[None] * 7)
    assert collect_sorted_rows(profile.describe_text(df)) == [("c", 0, 0, None, None)]
