"""Structured Streaming jobs and the runner that starts, resumes and stops them."""
