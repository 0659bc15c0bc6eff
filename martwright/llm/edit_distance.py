"""A bounded edit distance, made of SQL functions.

This is the bit-parallel algorithm of Myers (1999) on a diagonal band, as in Hyyrö (2003). A column
of the edit matrix is held as two bit masks: the rows where it rises and the rows where it falls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    getbit,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from martwright.llm.frames import let

# The band, and the carry out of it, must fit into a signed 64-bit number.
MAX_EDITS = 30


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Count the code points to insert, delete or replace, or give ``limit + 1`` if more are needed.

    The start and end that the texts share are skipped, so the work follows the part that differs.
    The result is null if a text is.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"The limit must be between 0 and {MAX_EDITS}, not {limit}")
    shortest = least(length(left), length(right))

    def after_start(start: Column) -> Column:
        end = _common_run_length(
            left, right, shortest - start, lambda run, step: -(run + step)
        )
        return let(
            end,
            lambda end: let(
                middles(start, end), lambda both: _banded_edit_distance(both, limit)
            ),
        )

    def middles(start: Column, end: Column) -> Column:
        parts = [
            text.substr(start + 1, length(text) - start - end) for text in (left, right)
        ]
        return array(*[when(p == "", array()).otherwise(split(p, "")) for p in parts])

    gap = F.abs(length(left) - length(right))
    start = common_prefix_length(left, right)
    return when(gap <= limit, let(start, after_start)).when(gap > limit, limit + 1)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Count the code points with which two texts both begin."""
    shortest = least(length(left), length(right))
    return _common_run_length(left, right, shortest, lambda run, _: run + 1)


def _common_run_length(
    left: Column,
    right: Column,
    most: Column,
    position: Callable[[Column, Column], Column],
) -> Column:
    """Measure by bisection how far two texts agree. ``position`` locates the next piece to try."""

    def extend(run: Column, step: Column, most: Column) -> Column:
        start = position(run, step)
        agrees = (step <= most - run) & (
            left.substr(start, step) == right.substr(start, step)
        )
        return when(agrees, run + step).otherwise(run)

    def bisect(most: Column) -> Column:
        powers = sequence(length(F.bin(most)) - 1, lit(0))
        steps = transform(powers, lambda power: F.pow(2, power).cast("int"))
        return aggregate(steps, lit(0), lambda run, step: extend(run, step, most))

    return let(most, bisect)


def _banded_edit_distance(both: Column, limit: int) -> Column:
    """Compare two arrays of characters whose lengths differ by at most ``limit``.

    In column j, bit b stands for row j - limit + b. The distance is tracked along the diagonal that
    ends in the matrix's last cell. It never falls, so beyond the limit the rest is skipped.
    """
    down, across = both[0], both[1]
    width = 2 * limit + 1
    band = (1 << width) - 1
    above_first_row = (1 << limit) - 1
    diagonal = size(down) - size(across)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        masks = [
            rises.cast("bigint").alias("rises"),
            falls.cast("bigint").alias("falls"),
        ]
        return struct(*masks, distance.cast("int").alias("distance"))

    def advance(before: Column, place: Column) -> Column:
        rises, falls = before["rises"], before["falls"]
        matches = sum(
            when(get(down, place + bit - limit) == across[place], 1 << bit).otherwise(0)
            for bit in range(width)
        )

        def free_diagonals(equal: Column) -> Column:
            carried = (equal.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(equal).bitwiseOR(falls).bitwiseAND(band)

        def next_state(free: Column) -> Column:
            gains = falls.bitwiseOR(free.bitwiseOR(rises).bitwiseXOR(band))
            free_below = shiftright(free, 1)
            return state(
                free.bitwiseAND(rises).bitwiseOR(
                    free_below.bitwiseOR(gains).bitwiseXOR(band)
                ),
                free_below.bitwiseAND(gains),
                before["distance"] + 1 - getbit(free, diagonal + limit),
            )

        after = let(let(matches, free_diagonals), next_state)
        return when(before["distance"] > limit, before).otherwise(after)

    places = F.slice(sequence(lit(0), size(across)), 1, size(across))
    first = state(lit(band ^ above_first_row), lit(above_first_row), F.abs(diagonal))
    return aggregate(places, first, advance)["distance"]
