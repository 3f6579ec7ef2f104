-- The ten 0.1-degree cells with the most distinct incidents.
WITH e AS (SELECT DISTINCT * FROM emergency_data WHERE incidentId IS NOT NULL AND type IS NOT NULL AND type <> 'None'),
     p AS (SELECT incidentId, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon FROM e),
     c AS (SELECT CAST(floor(lat * 10) AS INTEGER) AS cell_lat, CAST(floor(lon * 10) AS INTEGER) AS cell_lon,
                  count(DISTINCT incidentId) AS n_incidents, count(*) AS n_reports
           FROM p WHERE lat IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT CAST(row_number() OVER (ORDER BY n_incidents DESC, cell_lat, cell_lon) AS INTEGER) AS rank, *
           FROM c)
SELECT rank, cell_lat, cell_lon, n_incidents, n_reports FROM r WHERE rank <= 10
