"""Column expressions for dates, hourly arrays, error metrics and CSV parsing. All of them run in the JVM."""
