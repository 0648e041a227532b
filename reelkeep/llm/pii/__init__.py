"""Detect and redact personally identifiable information (PII), entirely in Spark SQL.

`candidates` generates overlapping high-recall spans and their features, `model` scores them with
boosted trees trained on the synthetic `examples`, and `redaction` selects spans and replaces them.
"""
