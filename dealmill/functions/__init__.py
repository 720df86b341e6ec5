"""Shared column expressions. All use Spark built-in functions, with no Python UDFs."""
