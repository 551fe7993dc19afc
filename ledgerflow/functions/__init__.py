"""Column expressions for money, dates and names. All of them run inside the JVM."""
