"""Column builders: pure Spark SQL expressions, no Python UDFs."""
