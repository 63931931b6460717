"""Column expressions. All use built-in Spark functions and run in the JVM."""
