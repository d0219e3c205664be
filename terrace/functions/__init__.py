"""Column expressions for JSON values, casts, timestamp arithmetic and monetary amounts. All run in the JVM."""
