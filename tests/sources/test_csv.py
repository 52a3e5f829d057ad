import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType

from gaugehouse.plans.exports.headers import read_with_raw_header
from gaugehouse.sources import csv
from gaugehouse.sources.reports import write_table
from gaugehouse.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    SchemaError,
    build_schema,
)
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows, session_settings

PEOPLE_SCHEMA = build_schema(name=STRING, age=BIGINT)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)

    def generate_text():
        # Generate random text from characters that need special handling in CSV.
        return rng.choice(
            [None, "".join(rng.choices("\",\\\n\r\t #'a📦", k=rng.randrange(6)))]
        )

    dst_gap_timestamp = datetime(2025, 3, 30, 2, 30, 0, 123_456)
    rows = [
        (generate_text(), key, 0.1 * key**5, dst_gap_timestamp, generate_text())
        for key in range(2_000)
    ]
    schema = build_schema(a=STRING, key=BIGINT, x=DOUBLE, at=TIMESTAMP_NTZ, b=STRING)
    df = create_inline_table(
        spark, [*rows, (None,) * 5, ("x" * 200_000, None, 1e-300, None, "null")], schema
    )
    write_table(df, str(tmp_path / "export"), "csv")
    assert collect_sorted_rows(
        csv.read_csv(spark, str(tmp_path / "export"), schema)
    ) == collect_sorted_rows(df)


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(
        "age,,name,born\r\n41,x,Ada,1984-02-29\r\n?,y,?,\r\n".encode("utf-8-sig")
    )
    schema = build_schema(name=STRING, age=BIGINT, born=DateType())
    people = csv.read_csv(spark, str(tmp_path), schema, missing_tokens=["?"])
    assert collect_sorted_rows(people) == [
        (None, None, None),
        ("Ada", 41, date(1984, 2, 29)),
    ]


def test_missing_column_fails_fast(spark, tmp_path):
    (tmp_path / "people.csv").write_text("name\nAda\n")
    with pytest.raises(SchemaError, match="lacks age"):
        csv.read_csv(spark, str(tmp_path), PEOPLE_SCHEMA)


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("name,age\n1,41\n")
    (tmp_path / "two.csv").write_text("age,name\n41,1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="does not conform"):
        csv.read_csv(spark, str(tmp_path), PEOPLE_SCHEMA).collect()


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    header = "whole,huge,fraction,odd,day,absent\n"
    (tmp_path / "one.csv").write_text(header + " -1 ,1,1,1,2025-01-01,NA\n" * 50)
    (tmp_path / "two.csv").write_text(header + "+2,9223372036854775808,2.50,1d,?,\n")
    df, inference_summary = csv.read_csv_inferred(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "string",
    ]
    assert [
        row.missing_cells for row in inference_summary.orderBy("position").collect()
    ] == [0, 0, 0, 0, 1, 51]
    assert collect_sorted_rows(df)[-1] == (2, 2.0**63, 2.5, "1d", None, None)


def test_large_file_is_split_when_read_with_multiline_file(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "name,age\n" + '"Lovelace, ""Ada""",36\n' * 20_000
    )
    (tmp_path / "two lines.csv").write_text('name,age\n"Grace\nHopper",85\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        dfs = [
            csv.read_csv(spark, str(tmp_path), PEOPLE_SCHEMA),
            csv.read_csv_inferred(spark, str(tmp_path))[0],
            read_with_raw_header(spark, str(tmp_path)),
        ]
        for people in dfs:
            assert collect_sorted_rows(people.groupBy("name").count()) == [
                ("Grace\nHopper", 1),
                ('Lovelace, "Ada"', 20_000),
            ]
            assert (
                people.groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
                < 2_000
            )


def test_missing_tokens_are_null_in_typed_columns_only(spark, tmp_path):
    (tmp_path / "people.csv").write_text("name,age\nNA,NA\nnull,n/a\n")
    assert collect_sorted_rows(csv.read_csv(spark, str(tmp_path), PEOPLE_SCHEMA)) == [
        ("NA", None),
        ("null", None),
    ]


def test_header_repair_requires_same_header_in_all_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Name,,Age\nAda,x,36\n")
    (tmp_path / "quoted.csv").write_text('"Name","","Age"\nGrace,y,85\n')
    assert read_with_raw_header(spark, str(tmp_path)).count() == 2
    (tmp_path / "swapped.csv").write_text("Age,,Name\n41,z,Alan\n")
    with pytest.raises(SchemaError, match="is not headed like"):
        read_with_raw_header(spark, str(tmp_path))
