"""Count ratios, rounded half up with integer arithmetic to avoid floating-point error on ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled_ratio(part: Column, whole: Column, scale: int) -> Column:
    part = part.cast("bigint")
    whole = whole.cast("bigint")
    return F.when(
        whole > 0, F.call_function("div", part * (2 * scale) + whole, whole * 2)
    )


def basis_points(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` in integer basis points, or null if ``whole`` is 0."""
    return _scaled_ratio(part, whole, 10_000)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a percentage with 2 decimal places, or null if ``whole`` is 0."""
    return basis_points(part, whole) / 100


def ratio(part: Column, whole: Column, places: int = 4) -> Column:
    """Return ``part / whole`` rounded to ``places`` decimal places, or null if ``whole`` is 0."""
    return _scaled_ratio(part, whole, 10**places) / 10**places


def total(amount: Column, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, normalizing -0.0 to 0.0 and mapping NaN and infinities to null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number + 0.0)
