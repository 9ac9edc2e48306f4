"""Column expressions that use only built-in Spark SQL functions and run on the JVM."""
