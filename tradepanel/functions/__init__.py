"""Column expressions for cleaning text, numbers and codes. All of them run inside the JVM."""
