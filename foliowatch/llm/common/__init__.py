"""Shared operator utilities: text batching, word hashing, document keys, filters and sampling."""
