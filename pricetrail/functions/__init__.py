"""Column expressions for money, text, time and JSON. All of them run inside the JVM."""
