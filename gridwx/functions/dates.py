"""Date column helpers and the Spanish calendar labels of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December, as shown on the dashboard.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Day names, Monday to Sunday (ISO weekday 1 to 7).
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# Seasons by month: December to February, March to May, June to August, the rest.
WINTER, SPRING, SUMMER, AUTUMN = "Invierno", "Primavera", "Verano", "Otoño"
# Day-type labels: weekend, and every other day (holidays are not distinguished).
WEEKEND_LABEL, WEEKDAY_LABEL = "Fin de semana", "Laborable"
# Texts that begin with a year, month and day.
FULL_DATE = r"^\d{4}-\d{2}-\d{2}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: Column | str) -> Column:
    """The date that a text states in full; a year or a year and month alone give NULL."""
    return F.when(_c(col).rlike(FULL_DATE), _c(col).try_cast("date"))


def local_day(col: Column | str) -> Column:
    """The business day written in a local ISO timestamp's first ten characters.

    ``2025-03-28T00:00:00+01:00`` is 2025-03-28; going through a UTC instant would move
    it to the day before. Text that is not a date gives NULL.
    """
    return strict_date(F.substring(_c(col), 1, 10))


def iso_weekday(col: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_c(col)) + F.lit(1)


def day_type(is_weekend: Column | str) -> Column:
    """'Fin de semana' for weekend days, else 'Laborable'."""
    return F.when(_c(is_weekend), F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL))


def season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), F.lit(WINTER))
        .when(month.isin(3, 4, 5), F.lit(SPRING))
        .when(month.isin(6, 7, 8), F.lit(SUMMER))
        .otherwise(F.lit(AUTUMN))
    )


def calendar_columns(col: Column | str) -> list[Column]:
    """year, quarter, month, month_name, iso_weekday, day_name, is_weekend, season."""
    d = _c(col)
    m = F.month(d)
    dow = iso_weekday(d)
    return [
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        m.cast("bigint").alias("month"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), m).alias("month_name"),
        dow.cast("bigint").alias("iso_weekday"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow).alias("day_name"),
        (dow >= F.lit(6)).alias("is_weekend"),
        season(m).alias("season"),
    ]
