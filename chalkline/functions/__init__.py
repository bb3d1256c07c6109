"""Column expressions for baseball and betting concepts. All run inside the JVM."""
