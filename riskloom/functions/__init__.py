"""Column expressions. None of them leaves the JVM or starts a job."""
