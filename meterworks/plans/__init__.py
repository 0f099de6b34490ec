"""The queries: one function per query, each building a DataFrame plan."""
