"""Loading, auditing and analysing ore-processing plant telemetry on Apache Spark."""
