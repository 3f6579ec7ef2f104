-- The first 20 vehicle rows by timestamp (NULLs first), id, then every other column.
WITH o AS (SELECT *, row_number() OVER (ORDER BY "timestamp" ASC NULLS FIRST, id ASC NULLS FIRST, deviceId ASC NULLS FIRST,
                  location ASC NULLS FIRST, speed ASC NULLS FIRST, direction ASC NULLS FIRST, make ASC NULLS FIRST,
                  model ASC NULLS FIRST, year ASC NULLS FIRST, fuelType ASC NULLS FIRST) AS rn
           FROM vehicle_data)
SELECT CAST(rn AS INTEGER) AS row_no, id, deviceId, "timestamp", location, speed, direction, make, model, year, fuelType
FROM o WHERE rn <= 20
