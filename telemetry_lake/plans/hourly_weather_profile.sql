-- Mean weather measures per UTC hour of day and condition as landed.
WITH w AS (SELECT DISTINCT * FROM weather_data WHERE "timestamp" IS NOT NULL)
SELECT CAST(CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) % 24 AS INTEGER) AS hour_of_day, weatherCondition,
       count(*) AS n_readings, avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
       avg(windSpeed) AS avg_wind_speed, avg(humidity) AS avg_humidity, avg(airQualityIndex) AS avg_air_quality
FROM w
GROUP BY 1, 2
