"""Tests for the UTC timestamp and solar position functions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from heliolake.functions import utc
from heliolake.functions.solar import with_sun_position
from tests.builders import DAY, parse_utc, make_period
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-30 01:30:00.000001",
        "2025-10-26 01:15",
        "2025-06-30 23:30",
        "1969-12-31 23:59:59.5",
    ],
)
def test_utc_functions_ignore_session_timezone(spark, text):
    time = parse_utc(text)
    half_hour = time.replace(minute=time.minute // 30 * 30, second=0, microsecond=0)
    cases = {
        "date": (utc.date("time"), time.date()),
        "month": (utc.month("time"), f"{time:%Y-%m}"),
        "slot": (utc.slot("time"), time.hour * 2 + time.minute // 30),
        "floor": (utc.floor_to("time", utc.HALF_HOUR), half_hour),
        "ceiling": (
            utc.ceil_to("time", utc.HALF_HOUR),
            half_hour + timedelta(minutes=30 * (time > half_hour)),
        ),
        "yesterday": (utc.shift("time", -utc.DAY), time - DAY),
        "text": (utc.format_iso("time"), f"{time:%Y-%m-%dT%H:%M:%SZ}"),
    }
    input_df = spark.range(1).select(
        utc.timestamp_literal(time.replace(tzinfo=None)).alias("time")
    )
    actual_df = input_df.select(
        *[column.alias(name) for name, (column, _) in cases.items()]
    )
    assert collect_sorted_rows(actual_df) == [
        tuple(expected for _, expected in cases.values())
    ]


def reference_sun_vector(time, latitude, longitude):
    """Return the (east, north, up) sun vector from Spencer's (1971) Fourier series, accurate to 0.5 degrees."""
    year_angle = 2 * math.pi * ((time - parse_utc("2025-01-01 00:00")) / DAY) / 365.2422
    basis = [1] + [
        trig_fn(n * year_angle) for n in (1, 2, 3) for trig_fn in (math.cos, math.sin)
    ]
    decl_coeffs = (
        0.006918,
        -0.399912,
        0.070257,
        -0.006758,
        0.000907,
        -0.002697,
        0.00148,
    )
    eot_coeffs = (0.000075, 0.001868, -0.032077, -0.014615, -0.040849)
    declination, equation_of_time = (
        sum(a * b for a, b in zip(coeffs, basis))
        for coeffs in (decl_coeffs, eot_coeffs)
    )
    hour_angle = (
        math.radians((time.hour + time.minute / 60 - 12) * 15 + longitude)
        + equation_of_time
    )
    equatorial_x = math.cos(declination) * math.cos(hour_angle)
    equatorial_z = math.sin(declination)
    sin_lat = math.sin(math.radians(latitude))
    cos_lat = math.cos(math.radians(latitude))
    east = -math.cos(declination) * math.sin(hour_angle)
    return (
        east,
        equatorial_z * cos_lat - equatorial_x * sin_lat,
        equatorial_z * sin_lat + equatorial_x * cos_lat,
    )


def test_sun_position_matches_reference_formula_worldwide(spark):
    rng = random.Random(3)
    samples = [
        (
            parse_utc("2025-01-01") + timedelta(minutes=rng.randrange(-(10**6), 10**6)),
            float(latitude),
            longitude,
        )
        for latitude in range(-90, 91, 10)
        for longitude in (-180.0, -75.0, 0.0, 151.2, 180.0)
    ]
    df = spark.createDataFrame(
        samples, "time timestamp, latitude double, longitude double"
    )
    for *sample, elevation, azimuth in collect_sorted_rows(
        with_sun_position(df, col("time"))
    ):
        assert 0 <= azimuth < 360
        elev_rad = math.radians(elevation)
        az_rad = math.radians(azimuth)
        actual = (
            math.cos(elev_rad) * math.sin(az_rad),
            math.cos(elev_rad) * math.cos(az_rad),
            math.sin(elev_rad),
        )
        assert math.degrees(math.dist(actual, reference_sun_vector(*sample))) < 0.6
