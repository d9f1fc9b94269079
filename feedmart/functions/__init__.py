"""Column expressions that run in the JVM and perform no I/O."""
