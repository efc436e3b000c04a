"""End-to-end plans: season tables, reports and the named jobs over source tables."""
