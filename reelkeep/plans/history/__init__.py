"""Catalogue history: merges, incremental loads, versioning and audit trails."""
