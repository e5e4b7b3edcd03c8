"""Strict number parsing and exact integer arithmetic.

Spark's casts are more lenient than the file formats, so each parser validates the syntax first.
All parsers return null for malformed or out-of-range input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    lit,
    octet_length,
    substring,
    when,
)


def parse_count(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional plus sign: ``+4`` and ``004`` are valid, ``4.0`` is not.

    Most yearly counts have one or two digits, so a fast path checks their bytes directly and skips the regex.
    """
    ends_in_digit = substring(text.cast("binary"), -1, 1).between(lit(b"0"), lit(b"9"))
    is_short = (octet_length(text) <= 2) & text.between("0", "99") & ends_in_digit
    return when(is_short | text.rlike(r"\A\+?[0-9]+\z"), text.try_cast(data_type))


def parse_signed_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_finite_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, such as ``0.25`` or ``1.5E-4``."""
    value = text.try_cast("double")
    is_well_formed = text.rlike(
        r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
    )
    return when(is_well_formed & (F.abs(value) < float("inf")), value)


def integer_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which is exact for any 64-bit operands."""
    return call_function("div", dividend, divisor)


def exact_fraction_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders fractions of positive 64-bit integers without rounding error.

    Two distinct fractions differ by more than 2^-126, so the integer part and two fractional digits
    in base 2^63 are enough to distinguish them. The intermediate products fit in 38 decimal digits.
    """
    base = lit(str(2**63)).cast("decimal(19,0)")
    first_dividend = (numerator % denominator).cast("decimal(19,0)") * base
    second_dividend = (first_dividend % denominator).cast("decimal(19,0)") * base
    return array(
        *(
            integer_quotient(value, denominator)
            for value in (numerator, first_dividend, second_dividend)
        )
    )
