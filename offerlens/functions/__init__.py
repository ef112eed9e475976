"""Column expressions: dates, prices, encodings.  All built-in, JVM-side."""
