"""Column expressions that run in the JVM and also support streaming DataFrames."""
