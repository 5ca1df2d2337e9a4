"""Readers for the input tables, the raw feed and the message topic."""
