"""Column expressions used across the operators; all run inside the JVM."""
