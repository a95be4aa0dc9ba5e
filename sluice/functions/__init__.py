"""Column expressions: typing rules, time arithmetic and JSON path access.

Everything here returns pyspark Column expressions built from built-in functions, so the work
stays inside the JVM and whole-stage code generation.
"""
