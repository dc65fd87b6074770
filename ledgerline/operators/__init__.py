"""DataFrame operators: cleaning, history, star schema, reports, dashboards, checks, telemetry."""
