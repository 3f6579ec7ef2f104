-- Vehicle rows per UTC event date (NULL timestamps form the NULL date).
SELECT DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS event_date, count(*) AS n_rows
FROM vehicle_data
GROUP BY 1
