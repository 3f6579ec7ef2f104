-- Per device: weather readings under each known condition (trimmed, any case) and other.
WITH w AS (SELECT DISTINCT * FROM weather_data WHERE deviceId IS NOT NULL),
     n AS (SELECT deviceId, lower(regexp_replace(weatherCondition, '^\s+|\s+$', '', 'g')) AS c FROM w)
SELECT deviceId, count(*) AS n_readings,
       count(*) FILTER (WHERE c = 'sunny') AS n_sunny,
       count(*) FILTER (WHERE c = 'cloudy') AS n_cloudy,
       count(*) FILTER (WHERE c = 'rain') AS n_rain,
       count(*) FILTER (WHERE c = 'snow') AS n_snow,
       count(*) FILTER (WHERE c IS NULL OR c NOT IN ('sunny', 'cloudy', 'rain', 'snow')) AS n_other,
       (count(*) FILTER (WHERE c = 'rain') + count(*) FILTER (WHERE c = 'snow')) / count(*) AS p_bad
FROM n
GROUP BY deviceId
