"""Required schemas for the reports' input tables, and validation of inputs against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gaugehouse.functions.expressions import column

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table does not match the required schema."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "dim_facility": build_schema(
        facility_id=STRING,
        facility_type=STRING,
        region_code=STRING,
        country=STRING,
        hub_id=STRING,
    ),
    "fact_volume": build_schema(
        facility_id=STRING,
        metric_type=STRING,
        metric_date=TIMESTAMP_NTZ,
        volume_metric=DOUBLE,
    ),
    "fact_daily_value": build_schema(
        country_code=STRING, snapshot_date=TIMESTAMP_NTZ, total_value=DOUBLE
    ),
    "fact_performance": build_schema(
        facility_id=STRING,
        country=STRING,
        facility_type=STRING,
        process_name=STRING,
        process_group=STRING,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        total_hours=DOUBLE,
        metric_a_hours=DOUBLE,
        metric_b_hours=DOUBLE,
        metric_c_hours=DOUBLE,
        metric_d_hours=DOUBLE,
        metric_e_hours=DOUBLE,
    ),
    "fact_quality_events": build_schema(
        event_id=BIGINT,
        facility_id=STRING,
        event_date=TIMESTAMP_NTZ,
        shift_id=STRING,
        event_units=BIGINT,
        category=STRING,
        root_cause=STRING,
    ),
    "fact_event_status": build_schema(event_id=BIGINT, status=STRING),
    "fact_buffer_events": build_schema(
        facility_id=STRING,
        process_path=STRING,
        event_start=TIMESTAMP_NTZ,
        event_end=TIMESTAMP_NTZ,
        event_family=STRING,
        event_cause=STRING,
        event_description=STRING,
        minutes_affected=DOUBLE,
        impact_bps=DOUBLE,
    ),
    "fact_forecast": build_schema(
        facility_id=STRING,
        region=STRING,
        forecast_timestamp=TIMESTAMP_NTZ,
        last_update_date=TIMESTAMP_NTZ,
        forecast_value_a=DOUBLE,
        actual_value_a=DOUBLE,
        forecast_value_b=DOUBLE,
        actual_value_b=DOUBLE,
    ),
    "rate_exports": build_schema(
        line_id=BIGINT,
        export_file=STRING,
        shift=STRING,
        day_text=STRING,
        process_group=STRING,
        interval_start_local=STRING,
        interval_end_local=STRING,
        dow=STRING,
        week_number=INT,
        year_number_sun=INT,
        predicted_rate=STRING,
        actual_rate=STRING,
        planned_rate=STRING,
        variance_flag=STRING,
    ),
    "companies": build_schema(
        row_id=BIGINT,
        company=STRING,
        valuation=STRING,
        date_joined=STRING,
        industry=STRING,
        city=STRING,
        country_region=STRING,
        continent=STRING,
        year_founded=BIGINT,
        select_investors=STRING,
    ),
    "company_corrections": build_schema(
        key_column=STRING,
        key_value=STRING,
        column_name=STRING,
        new_value=STRING,
        priority=BIGINT,
    ),
    "health_survey": build_schema(
        person_id=BIGINT,
        age=BIGINT,
        sex=STRING,
        race=STRING,
        education=STRING,
        occupation=STRING,
        native_country=STRING,
        hours_per_week=BIGINT,
        salary=STRING,
        height=BIGINT,
        weight=DOUBLE,
        ap_hi=BIGINT,
        ap_lo=BIGINT,
        cholesterol=BIGINT,
        gluc=BIGINT,
        smoke=BIGINT,
        alco=BIGINT,
        active=BIGINT,
        cardio=BIGINT,
        score=BIGINT,
    ),
    "price_responses": build_schema(
        response_id=BIGINT,
        symbol=STRING,
        currency=STRING,
        fetched_at=TIMESTAMP_NTZ,
        payload=STRING,
    ),
    "lineitem": build_schema(
        l_orderkey=BIGINT,
        l_partkey=BIGINT,
        l_linenumber=INT,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
        l_shipdate=TIMESTAMP_NTZ,
    ),
    "orders": build_schema(o_orderkey=BIGINT, o_custkey=BIGINT),
    "customer": build_schema(c_custkey=BIGINT, c_nationkey=BIGINT),
    "nation": build_schema(n_nationkey=BIGINT, n_name=STRING, n_regionkey=BIGINT),
    "region": build_schema(r_regionkey=BIGINT, r_name=STRING),
    "part": build_schema(
        p_partkey=BIGINT,
        p_name=STRING,
        p_brand=STRING,
        p_type=STRING,
        p_retailprice=DOUBLE,
    ),
}

# Source types that may be cast to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    INT: (ByteType, ShortType),
    BIGINT: (IntegralType,),
    DOUBLE: (NumericType,),
    TIMESTAMP_NTZ: (TimestampType, DateType),
}


def get_declared_schema(
    table_name: str, column_names: Sequence[str] | None = None
) -> StructType:
    """Return a table's declared schema, optionally restricted to ``column_names``."""
    schema = SCHEMAS[table_name]
    return (
        schema
        if column_names is None
        else StructType([schema[name] for name in column_names])
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` in their declared order and types, converting NaN to null.

    Raises ``SchemaError`` listing every column that is missing or has an incompatible type.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        source_type = source_types.get(field.name)
        if source_type is None:
            errors.append(f"{field.name} is absent")
        elif source_type != field.dataType and not isinstance(
            source_type, _COMPATIBLE_SOURCE_TYPES.get(field.dataType, ())
        ):
            errors.append(
                f"{field.name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(
        [_conform_column(field, source_types[field.name]) for field in schema]
    )


def _conform_column(field: StructField, source_type: DataType) -> Column:
    value = column(field.name)
    if source_type != field.dataType:
        value = value.cast(field.dataType)
    if field.dataType == DOUBLE:
        value = nanvl(value, lit(None))
    return value.alias(field.name)
