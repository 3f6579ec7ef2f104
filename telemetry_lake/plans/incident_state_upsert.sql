-- Per incident: its latest report's status, type and device, first and last report, reports.
WITH e AS (SELECT DISTINCT * FROM emergency_data
           WHERE type IS NOT NULL AND type <> 'None' AND incidentId IS NOT NULL AND "timestamp" IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY incidentId ORDER BY "timestamp" DESC, id DESC) AS rn,
                  min("timestamp") OVER (PARTITION BY incidentId) AS first_reported,
                  count(*) OVER (PARTITION BY incidentId) AS n_reports
           FROM e)
SELECT incidentId, status, type, deviceId, id AS last_report_id, first_reported, "timestamp" AS last_reported, n_reports
FROM r WHERE rn = 1
