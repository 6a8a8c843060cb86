"""Column expressions shared by all jobs. They run natively in the JVM, without UDFs."""
