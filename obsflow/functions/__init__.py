"""Column expressions shared across jobs. All are evaluated in the JVM, without Python UDFs."""
