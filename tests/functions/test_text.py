import pytest
from pyspark.sql.functions import lit

from gaugehouse.functions import text
from tests.support import evaluate

WORDS = ["", "a", "ab", "Société", "科技📦x"]


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 3), (-2, None), (1, -1), (4, 2), (-9, 1)]
)
def test_slice_text_matches_python_slicing(spark, start, stop):
    expected = [word[start:stop] for word in WORDS]
    assert evaluate(spark, text.slice_text("x", start, stop), [*WORDS, None]) == [
        *expected,
        None,
    ]


def test_strips_leading_and_trailing_whitespace(spark):
    padded = [" Day\t", " a b\r\n", " \t ", None]
    assert evaluate(spark, text.strip_whitespace("x"), padded) == [
        "Day",
        "a b",
        "",
        None,
    ]


def test_strip_chars_treats_argument_as_character_set(spark):
    assert evaluate(spark, text.strip_chars("x", "$B"), ["$12B", "B$1B2$B", "$B"]) == [
        "12",
        "1B2",
        "",
    ]
    assert evaluate(spark, text.strip_chars("x", "$B", "right"), ["$12B"]) == ["$12"]


def test_title_case_splits_at_spaces_only(spark):
    names = [" sAN  francisco\t", "o'neil-smith", "ÅBO"]
    assert evaluate(spark, text.title_case("x"), names) == [
        "San  Francisco",
        "O'neil-smith",
        "Åbo",
    ]


def test_split_and_replace_treat_arguments_as_literals(spark):
    assert evaluate(
        spark, text.split_piece("x", ".", 1), ["a.b.c", "a.", "a", None]
    ) == ["b", "", None, None]
    assert evaluate(spark, text.replace_text("x", ".", "$1"), ["a.b"]) == ["a$1b"]


def test_concat_text_propagates_nulls(spark):
    assert evaluate(
        spark, text.concat_text("x", lit("b"), separator=", "), ["a", None]
    ) == ["a, b", None]
