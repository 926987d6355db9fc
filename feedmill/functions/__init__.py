"""Column expressions for counts, times, markup and JSON. All of them run in the JVM."""
