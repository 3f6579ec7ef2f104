-- The vehicle table with one row per id (copies are equal in every column).
SELECT DISTINCT * FROM vehicle_data
