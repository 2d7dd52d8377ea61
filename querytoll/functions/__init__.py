"""Column expressions shared by all jobs. They use only Spark's built-in functions and run in the JVM."""
