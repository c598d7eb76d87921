"""Responses from day folders, current conditions from a stream, and text that repeats keys."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tidemill.plans import calls
from tidemill.streaming.weather_ingest import LANDING_SCHEMA, update_conditions
from tidemill.workspace import fresh_folder


def response(city: str, at: int, temp: float = 300.0) -> str:
    """A made-up response of the weather service."""
    main = {"temp": temp, "feels_like": 1, "temp_min": 1, "temp_max": 1, "pressure": 1, "humidity": 50}
    return json.dumps({
        "name": city, "weather": [{"description": "mist"}], "main": main, "wind": {"speed": 1.5},
        "sys": {"sunrise": 1, "sunset": 2}, "dt": at, "timezone": 0,
    })


def test_nothing_landed_yet(spark):
    root = fresh_folder(spark, "conditions")
    spark.createDataFrame([], LANDING_SCHEMA).write.parquet(f"{root}/in")
    assert update_conditions(spark, f"{root}/in", f"{root}/table", f"{root}/checkpoint").collect() == []
