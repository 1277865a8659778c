"""Regression terms whose weighted sum is the output model's predicted yield.

Panel output is nearly proportional to irradiance, so all other features enter as corrections to
that relationship. Every term is 0 without sunlight. Missing weather is imputed with typical values
and out-of-range values are clipped, so the model gives a sensible prediction for any row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofyear

from heliolake.functions import utc

# Maps each variable to its SQL expression and the centre and scale used to standardise it.
_WEATHER_CONDITIONS = {
    "direct_radiation": ("try_divide(direct_radiation, shortwave_radiation)", 0.5, 0.3),
    "diffuse_radiation": (
        "try_divide(diffuse_radiation, shortwave_radiation)",
        0.5,
        0.3,
    ),
    "direct_normal_irradiance": ("direct_normal_irradiance", 300, 300),
    "temperature_2m": ("temperature_2m", 12, 8),
    "relative_humidity_2m": ("relative_humidity_2m", 70, 20),
    "dew_point_2m": ("dew_point_2m", 6, 8),
    "cloud_cover": ("cloud_cover", 55, 35),
    "cloud_cover_low": ("cloud_cover_low", 35, 35),
    "cloud_cover_mid": ("cloud_cover_mid", 30, 35),
    "cloud_cover_high": ("cloud_cover_high", 30, 35),
    "wind_speed_10m": ("wind_speed_10m", 15, 10),
    "surface_pressure": ("surface_pressure", 1005, 15),
    "precipitation": ("precipitation", 0, 1),
    "is_day": ("is_day", 1, 1),
}

CALENDAR_FEATURES = ("slot", "day_of_year")
WEATHER_FEATURES = ("shortwave_radiation", *_WEATHER_CONDITIONS)

_SHARED_EXPRESSIONS = {
    "_sun": "least(greatest(shortwave_radiation, 0), 1500) * 0.001D",
    "_morning": "sin((slot + 0.5D) * (2 * pi() / 48))",
    "_noon": "-cos((slot + 0.5D) * (2 * pi() / 48))",
    "_winter": "cos(day_of_year * (2 * pi() / 365.25D))",
    # Weather is hourly, but an hour's second half is brighter before noon and darker after noon.
    "_half": "-cos(slot * pi())",
}
_RADIATION_TERMS = {
    "sun": "_sun",
    "sun_squared": "_sun * _sun",
    "daylight": "sign(_sun)",
}
_CALENDAR_TERMS = {
    "daylight_half_hour": "sign(_sun) * _half * _morning",
    "daylight_morning": "sign(_sun) * _morning",
    "daylight_noon": "sign(_sun) * _noon",
    "sun_half_hour": "_sun * _half * _morning",
    "sun_morning": "_sun * _morning",
    "sun_noon": "_sun * _noon",
    "sun_winter": "_sun * _winter * 0.1D",
}
# Standardised values are scaled by 0.1 and clipped to [-0.3, 0.3]. The small scale strengthens
# the effective ridge penalty, since these corrections are expected to be small.
_WEATHER_TERMS = {
    f"sun_{name}": (
        f"_sun * least(greatest(nvl({sql} - {centre}, 0) * {0.1 / scale}D, -0.3D), 0.3D)"
    )
    for name, (sql, centre, scale) in _WEATHER_CONDITIONS.items()
}

TERMS = _RADIATION_TERMS | _CALENDAR_TERMS | _WEATHER_TERMS
TERM_SETS = {
    "radiation": tuple(_RADIATION_TERMS),
    "radiation_calendar": (*_RADIATION_TERMS, *_CALENDAR_TERMS),
    "all": tuple(TERMS),
}


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the calendar features derived from the ``time`` column."""
    day_of_year = dayofyear(utc.date("time"))
    return df.withColumns({"slot": utc.slot("time"), "day_of_year": day_of_year})


def with_terms(df: DataFrame) -> DataFrame:
    """Add a column for each regression term. Requires the weather and calendar features."""
    with_shared = df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _SHARED_EXPRESSIONS.items()]
    )
    terms = with_shared.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in TERMS.items()]
    )
    return terms.drop(*_SHARED_EXPRESSIONS)
