"""Column expressions shared by the jobs."""

from towerline.functions.expressions import (
    dwell_level,
    haversine_km,
    int_div,
    parse_wall_time,
    rounded_ratio,
    second_of_day,
    sector_code,
)
