"""Readers and writers: source tables, snapshot deliveries, page manifests."""
