"""Analysis tables and reports over the published catalogue."""
