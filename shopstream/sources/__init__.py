"""Readers for the shop's logs and writers for what the jobs publish."""
