"""Column expressions that give each business rule a single definition. All of them run in the JVM."""
