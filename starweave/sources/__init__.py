"""Input readers and crash-safe writers for tables and models."""
