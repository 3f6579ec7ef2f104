-- Per incident: first active report, first resolution at or after it, minutes open.
WITH e AS (SELECT DISTINCT * FROM emergency_data
           WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL AND type IS NOT NULL AND type <> 'None'),
     f AS (SELECT incidentId, min("timestamp") FILTER (WHERE status = 'Active') AS first_active, count(*) AS n_reports
           FROM e GROUP BY incidentId),
     r AS (SELECT f.incidentId, min(e."timestamp") AS first_resolved
           FROM f JOIN e ON e.incidentId = f.incidentId AND e.status = 'Resolved' AND e."timestamp" >= f.first_active
           GROUP BY f.incidentId)
SELECT f.incidentId, f.first_active, r.first_resolved,
       (epoch_us(r.first_resolved) - epoch_us(f.first_active)) / 60e6 AS minutes_open, f.n_reports
FROM f LEFT JOIN r ON f.incidentId = r.incidentId
WHERE f.first_active IS NOT NULL
