"""Column expressions. None of them raises on a bad value or leaves the JVM."""
