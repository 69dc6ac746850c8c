"""Column-level helpers. Each takes and returns Spark SQL expression strings, so all evaluation runs in the JVM."""
