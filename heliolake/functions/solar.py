"""Solar position, computed with the low-precision formulas of the Astronomical Almanac.

Michalsky (1988), "The Astronomical Almanac's algorithm for approximate solar position", reports
an accuracy of 0.01 degrees from 1950 to 2050.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_seconds

from heliolake.functions import utc

# The J2000 epoch (2000-01-01 12:00 UTC) in Unix seconds, from which the formulas count days.
_J2000 = 946_728_000

# Each step may depend on earlier ones. The last three columns are the unit vector towards the sun.
_SUN_POSITION_STEPS = (
    {
        "_anomaly": "radians(357.528D + 0.9856003D * _days)",
        "_tilt": "radians(23.439D - 0.0000004D * _days)",
        "_sidereal": "radians(280.46061837D + 360.98564736629D * _days + longitude)",
        "_latitude": "radians(latitude)",
    },
    {
        "_ecliptic": """radians(
            280.460D + 0.9856474D * _days + 1.915D * sin(_anomaly) + 0.020D * sin(2 * _anomaly))"""
    },
    {
        "_x": "cos(_ecliptic)",
        "_y": "sin(_ecliptic) * cos(_tilt)",
        "_z": "sin(_ecliptic) * sin(_tilt)",
    },
    {"_meridian": "_x * cos(_sidereal) + _y * sin(_sidereal)"},
    {
        "_east": "_y * cos(_sidereal) - _x * sin(_sidereal)",
        "_north": "_z * cos(_latitude) - _meridian * sin(_latitude)",
        "_up": "_z * sin(_latitude) + _meridian * cos(_latitude)",
    },
)


def with_sun_position(locations_df: DataFrame, time: Column) -> DataFrame:
    """Add the solar position at ``time`` to rows with a ``latitude`` and ``longitude``.

    ``elevation_deg`` is geometric, without refraction, and negative at night. ``azimuth_deg``
    is measured clockwise from north, in the range [0, 360).
    """
    df = locations_df.withColumn("_days", (unix_seconds(time) - _J2000) / utc.DAY)
    for step in _SUN_POSITION_STEPS:
        df = df.withColumns({name: expr(formula) for name, formula in step.items()})
    return df.select(
        *locations_df.columns,
        expr(
            "degrees(atan2(_up, sqrt(_east * _east + _north * _north))) AS elevation_deg"
        ),
        expr("(degrees(atan2(_east, _north)) + 360) % 360 AS azimuth_deg"),
    )
