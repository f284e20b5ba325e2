"""Column functions. All are built-in Spark expressions, so they run in generated JVM code.

Expressions generated in bulk (one per field or rule) are built as SQL strings. Every `Column`
operation is a Py4J call into the JVM, and thousands of them would add seconds to each job.
"""
