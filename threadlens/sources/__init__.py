"""Readers and writers: the feed, landing CSV, staging, publishing and the catalog."""
