"""A keyed pseudo-random permutation of ``0 .. size - 1`` as a Spark expression (Black and Rogaway, 2002).

A Feistel network permutes a near-square grid just large enough to cover the range. A value that maps to one of the
grid's few out-of-range cells is permuted again until it is back in range (cycle walking).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    ceil,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

# Each double round updates one half of the value and then the other.
_DOUBLE_ROUNDS = 4


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index in ``0 .. size - 1`` to its position in the permutation for ``key``."""
    num_rows, width = _grid_shape(size)

    def double_round(cell: Column, round_id: Column) -> Column:
        row = pmod(
            integer_divide(cell, width)
            + _feistel_round_value(key, round_id, cell % width, num_rows),
            num_rows,
        )
        return row * width + pmod(
            cell % width + _feistel_round_value(key, -round_id, row, width), width
        )

    return _cycle_walk(index, size, list(range(1, _DOUBLE_ROUNDS + 1)), double_round)


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Invert ``permute``, returning the index that maps to ``position``."""
    num_rows, width = _grid_shape(size)

    def double_round(cell: Column, round_id: Column) -> Column:
        row = integer_divide(cell, width)
        col = pmod(
            cell % width - _feistel_round_value(key, -round_id, row, width), width
        )
        return (
            pmod(row - _feistel_round_value(key, round_id, col, num_rows), num_rows)
            * width
            + col
        )

    return _cycle_walk(position, size, list(range(_DOUBLE_ROUNDS, 0, -1)), double_round)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers. Unlike flooring a division of doubles, this is exact for every long."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def _grid_shape(size: Column) -> tuple[Column, Column]:
    num_rows = greatest(ceil(sqrt(size)), lit(1))
    return num_rows, greatest(integer_divide(size + num_rows - 1, num_rows), lit(1))


def _feistel_round_value(
    key: Column, round_id: Column, half: Column, modulus: Column
) -> Column:
    return pmod(xxhash64(key, round_id, half), modulus)


def _cycle_walk(
    start: Column,
    size: Column,
    round_ids: list[int],
    double_round: Callable[[Column, Column], Column],
) -> Column:
    """Apply the Feistel network to ``start``, repeating until the result is below ``size``.

    A walk never visits an out-of-range cell twice, so the number of such cells is an exact bound on its length. There
    are fewer than ``sqrt(size)`` of them, and at most that many inputs take the cycle-walking branch.
    """
    num_rows, width = _grid_shape(size)

    def apply_network(cell: Column) -> Column:
        return aggregate(lit(round_ids), cell, double_round)

    def walk_into_range(initial: Column) -> Column:
        steps = array_repeat(initial, (num_rows * width - size).cast("int"))
        walked = aggregate(
            steps,
            initial,
            lambda cell, _: when(cell < size, cell).otherwise(apply_network(cell)),
        )
        return when(initial < size, initial).otherwise(walked)

    return aggregate(lit(round_ids), start.cast("long"), double_round, walk_into_range)
