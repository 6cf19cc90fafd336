"""Column functions for byte sizes, checksums, entropy and durations."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    shiftright,
    split,
    transform,
    translate,
    when,
)

_SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB")
_NEXT_UNIT_THRESHOLD = 10240


def format_size(total_bytes: Column) -> Column:
    """Format a byte count, e.g. ``812 kB``, in the smallest unit whose value, rounded half up, is below 10240."""
    size = when(
        total_bytes < _NEXT_UNIT_THRESHOLD,
        concat(total_bytes.cast("string"), lit(" bytes")),
    )
    for power, unit in enumerate(_SIZE_UNITS, 1):
        half_units = shiftright(total_bytes.cast("bigint"), 10 * power - 1)
        rounded = shiftright(half_units + 1, 1)
        text = concat(rounded.cast("string"), lit(f" {unit}"))
        size = (
            size.otherwise(text)
            if unit == _SIZE_UNITS[-1]
            else size.when(rounded < _NEXT_UNIT_THRESHOLD, text)
        )
    return size


@cache
def _decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents. Only the first two planes contain any."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in the text, in any Unicode script, pass the Luhn checksum."""
    digits = translate(regexp_replace(number, r"\P{Nd}", ""), *_decimal_digits())

    def apply_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def character_entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a non-empty string from its character frequencies, in bits per character."""

    def compute_frequency(character: Column) -> Column:
        return (length(text) - length(replace(text, character))) / length(text)

    frequencies = transform(array_distinct(split(text, "")), compute_frequency)
    return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ values, independent of the session time zone."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
