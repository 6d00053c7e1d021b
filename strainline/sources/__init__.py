"""Readers: stored tables, API payloads, the HTTP service and relational databases."""
