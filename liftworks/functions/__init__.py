"""Column expressions. Everything here uses Spark's built-in functions and runs in the JVM."""
