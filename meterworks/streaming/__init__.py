"""Structured Streaming jobs over the usage feed and the account change feed."""
