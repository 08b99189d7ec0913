"""Column expressions over vector columns; all run inside the JVM."""
