"""Readers and writers: raw source tables, stored web pages and the panel."""
