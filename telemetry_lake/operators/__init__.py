"""DataFrame-to-DataFrame operators. Jobs in ``telemetry_lake.plans`` wire them to
tables. The few that touch storage say so: state tables write versions, and some
operators checkpoint small derived tables (segment statistics, partial trips,
cluster labels) in the session's checkpoint folder to cut lineage."""
