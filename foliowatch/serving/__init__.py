"""Serving layer: queries against the stored tables for single requests and batches of requests."""
