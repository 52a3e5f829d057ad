"""Numeric parsing, rounding and formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    rint,
    rpad,
    struct,
    when,
)

from gaugehouse.functions.expressions import ColumnOrName, column

PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
BILLIONS_PATTERN = r"\A\$([0-9]+)B\z"

# An exact number is stored as two decimals, each with headroom to sum 10 ** 13 rows: ``coarse`` holds the integer part
# and the leading fractional digits, and ``fine`` holds the remaining digits in units of 10 ** -EXACT_SCALE.
MAX_INTEGER_DIGITS = 21
_COARSE_SCALE = 4
_FINE_SCALE = 25
EXACT_SCALE = _COARSE_SCALE + _FINE_SCALE


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal as ``data_type``; null otherwise, even for ``NaN`` and ``1d``, which a cast accepts."""
    text = column(text)
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast(data_type))


def parse_billions(text: ColumnOrName) -> Column:
    """Parse whole billions, e.g. ``$12B`` as 12; null for other formats, such as ``$1.5B`` or ``$900M``."""
    return regexp_extract(column(text), BILLIONS_PATTERN, 1).try_cast("bigint")


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round a double as NumPy does: scale, round half to even, then scale back. Normalizes negative zero."""
    factor = 10.0**digits
    return rint(column(value) * factor) / factor + 0.0


def round_half_away(value: ColumnOrName, digits: int = 0) -> Column:
    """Round a double half away from zero, as SQL warehouses do. Normalizes negative zero."""
    return F.round(column(value), digits) + 0.0


def exact_quotient(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide decimals or integers and round half to even; null for a zero denominator.

    Spark's decimal division rounds the quotient first, which turns near-ties into ties at large row counts.
    Rounding based on the remainder avoids this double rounding and is exact at any size.
    """
    quantum = lit(Decimal(1).scaleb(-digits))
    dividend = when(denominator < 0, -numerator).otherwise(numerator)
    step = when(denominator != 0, F.abs(denominator)) * quantum
    remainder = pmod(dividend, step * 2)
    increment = (
        when(remainder <= step * Decimal("0.5"), 0)
        .when(remainder < step * Decimal("1.5"), 1)
        .otherwise(2)
    )
    unscaled_quotient = ((dividend - remainder) / step).cast(
        "decimal(30,0)"
    ) + increment
    return (unscaled_quotient * quantum).cast(f"decimal({26 + digits},{digits})")


def parse_exact(text: ColumnOrName) -> Column:
    """Parse a plain decimal losslessly into a struct for ``sum_exact``; null for other text.

    Fails the job if a value exceeds ``MAX_INTEGER_DIGITS`` integer digits or ``EXACT_SCALE`` fractional digits.
    """
    text = column(text)
    coarse_type = f"decimal(28,{_COARSE_SCALE})"
    fine_type = "decimal(28,0)"
    integer_pattern = rf"\A *[+-]?0*[0-9]{{1,{MAX_INTEGER_DIGITS}}}"
    coarse = regexp_extract(text, rf"[+-]?[0-9]+(\.[0-9]{{1,{_COARSE_SCALE}}})?", 0)
    fine_digits = regexp_extract(text, rf"\.[0-9]{{{_COARSE_SCALE}}}([0-9]*)", 1)
    fine = concat(
        when(text.contains("-"), "-").otherwise(""), rpad(fine_digits, _FINE_SCALE, "0")
    )

    def to_struct(coarse: Column, fine: Column) -> Column:
        return struct(
            coarse.try_cast(coarse_type).alias("coarse"),
            fine.try_cast(fine_type).alias("fine"),
        )

    return (
        when(
            text.rlike(rf"{integer_pattern}(\.[0-9]{{1,{_COARSE_SCALE}}})? *\z"),
            to_struct(text, lit(None)),
        )
        .when(
            text.rlike(rf"{integer_pattern}\.[0-9]{{1,{EXACT_SCALE}}}0* *\z"),
            to_struct(coarse, fine),
        )
        .when(
            text.rlike(PLAIN_DECIMAL),
            raise_error(concat(lit("too many digits for an exact sum: "), text)),
        )
    )


def sum_exact(value: ColumnOrName, negated: Column | None = None) -> Column:
    """Aggregate function: sum ``parse_exact`` values or their partial sums, subtracting where ``negated`` is true."""

    def sum_signed(component: Column) -> Column:
        return F.sum(
            component
            if negated is None
            else when(negated, -component).otherwise(component)
        )

    return struct(
        *(sum_signed(column(value)[name]).alias(name) for name in ("coarse", "fine"))
    )


def exact_sum_to_decimal(exact_sum: ColumnOrName) -> Column:
    """Convert a ``sum_exact`` result to a decimal whose ``exact_quotient`` by a count is exact for up to three places.

    Rounding ties for such a quotient fall within the coarse scale, so it only matters whether lower digits are nonzero.
    """
    fine = coalesce(column(exact_sum)["fine"], lit(0))
    carry_unit = lit(Decimal(10**_FINE_SCALE))
    remainder = pmod(fine, carry_unit)
    quantum = Decimal(1).scaleb(-_COARSE_SCALE)
    carry = ((fine - remainder) / carry_unit).cast("decimal(15,0)") * quantum
    return column(exact_sum)["coarse"].cast("decimal(37,5)") + (
        carry + when(remainder > 0, quantum / 2).otherwise(0)
    )


def exact_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate function: compute the mean of a decimal column, rounded half to even; null if there are no values."""
    return exact_quotient(F.sum(column(value)), count(column(value)), digits)


def format_fixed(value: ColumnOrName, digits: int, suffix: str = "") -> Column:
    """Format a number with exactly ``digits`` decimal places, rounding half to even, and append ``suffix``."""
    rounded = round_half_even(value, digits).try_cast(f"decimal(38,{digits})")
    return concat(rounded.cast("string"), lit(suffix))


def format_percent(fraction: ColumnOrName, digits: int = 0) -> Column:
    """Format a fraction as a percentage, e.g. 0.87 as ``87%``."""
    return format_fixed(column(fraction) * 100, digits, "%")


def format_millions(value: ColumnOrName) -> Column:
    """Format in millions, e.g. 12,340,000 as ``12.3M``. Dividing directly by 100,000 keeps rounding ties exact."""
    return format_fixed(rint(column(value) / 100_000) / 10, 1, "M")
