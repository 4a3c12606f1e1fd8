"""Sources and sinks: tables, the raw feed, CSV extracts, the patient store and JDBC."""
