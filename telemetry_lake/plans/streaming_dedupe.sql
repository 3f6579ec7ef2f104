-- One vehicle row per id.
SELECT DISTINCT * FROM vehicle_data
