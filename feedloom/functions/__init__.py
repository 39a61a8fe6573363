"""Column expressions for timestamps, numbers and JSON fields. All run natively in the JVM."""
