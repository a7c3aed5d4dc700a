"""Column expressions. All except the web page parser run natively in the JVM."""
