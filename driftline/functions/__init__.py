"""Column expressions shared by the jobs. They take column names and run in the JVM, without Python UDFs."""
