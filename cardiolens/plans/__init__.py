"""Query plans: reports, extracts, dashboard datasets, scenario analyses and load jobs."""
