"""Column expressions shared by the operators; all are JVM-side built-ins."""

from gridwx.functions.dates import (
    calendar_columns,
    day_type,
    local_day,
)
from gridwx.functions.numeric import (
    cooling_degree_days,
    heating_degree_days,
    lenient_double,
    round_half_away,
)
from gridwx.functions.text import is_total_series, md5_id

__all__ = [
    "calendar_columns",
    "cooling_degree_days",
    "day_type",
    "heating_degree_days",
    "is_total_series",
    "lenient_double",
    "local_day",
    "md5_id",
    "round_half_away",
]
