SELECT *, 'noaa_lcd' AS weather_source FROM ${interpolated_weather}
