"""Data quality checks for deliveries, and reports on data lost during cleaning."""
