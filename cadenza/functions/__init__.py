"""Column expressions shared by the jobs; all run inside the JVM except the
token and body checks, which are Arrow-batched pandas UDFs."""
