"""Column expressions that use only Spark built-ins, so all rows are processed in the JVM."""
