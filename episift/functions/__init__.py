"""Column expressions. Each takes column names and returns a native Spark ``Column``.

They are built from SQL strings because records are wide: every ``Column`` operator is a call into
the JVM, and building 44 fields operator by operator takes longer than running a small job.
"""
