import pytest
from pyspark.errors import PySparkException

from gaugehouse.operators.corrections import apply_corrections
from gaugehouse.sources.schemas import SCHEMAS, SchemaError
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


def corrected(spark, corrections):
    people = [(1, "Ada", 1815), (2, "Ada", None), (3, "Grace", 1906), (4, None, 1912)]
    df = create_inline_table(spark, people, "id int, name string, born int")
    return apply_corrections(
        df,
        create_inline_table(spark, corrections, SCHEMAS["company_corrections"]),
        ["id", "name"],
    )


def test_conflicting_corrections_resolve_by_specificity_then_priority(spark):
    corrections = [
        ("id", "1", "born", "1800", 0),
        ("name", "Ada", "born", "1816", 9),
        ("name", "Ada", "born", "1999", 8),
        ("id", "3", "name", "Ada", 0),
        ("name", None, "born", "1", 0),
        ("id", "4", "born", None, None),
    ]
    expected = [
        (1, "Ada", 1800, 1),
        (2, "Ada", 1816, 1),
        (3, "Ada", 1906, 1),
        (4, None, None, 1),
    ]
    assert (
        collect_sorted_rows(corrected(spark, corrections))
        == collect_sorted_rows(corrected(spark, corrections[::-1] * 2))
        == expected
    )
    assert {row.changed_cells for row in corrected(spark, []).collect()} == {0}


def test_invalid_correction_fails_the_job(spark):
    with pytest.raises(SchemaError, match="cannot correct age by id"):
        corrected(spark, [("id", "1", "age", "36", 0)])
    with pytest.raises(PySparkException, match="cannot convert born: soon"):
        corrected(spark, [("id", "1", "born", "soon", 0)]).collect()
