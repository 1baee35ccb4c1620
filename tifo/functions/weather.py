"""Weather classification from rain chance, temperature and condition text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Assumed values when a reading is missing.
NO_RAIN_VALUE = 20
NO_TEMP_VALUE = 18.0
# Monthly climate defaults (°C, January to December) and other defaults used
# when no forecast covers a date.
CLIMATE_TEMP_C = (8, 10, 13, 16, 21, 27, 32, 31, 25, 18, 12, 9)
CLIMATE_RAIN_PCT = 20
CLIMATE_WIND_KPH = 15.0
CLIMATE_HUMIDITY = 50


def weather_class(rain_pct: Column, temp_c: Column, condition: Column) -> Column:
    rain = F.coalesce(rain_pct.cast("double"), F.lit(float(NO_RAIN_VALUE)))
    temp = F.coalesce(temp_c.cast("double"), F.lit(NO_TEMP_VALUE))
    cloudy_text = F.coalesce(condition.contains("nub"), F.lit(False))
    return (F.when(rain > 60, "heavy_rain")
            .when(rain > 30, "rain")
            .when(temp < 5, "extreme_cold")
            .when((rain > 10) | cloudy_text, "cloudy")
            .otherwise("clear"))
