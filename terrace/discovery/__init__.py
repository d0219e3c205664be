"""Infer feed configuration from data: profiling, schema drift, field mappings and rule suites."""
