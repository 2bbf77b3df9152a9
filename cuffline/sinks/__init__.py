"""Output sinks. Writing a load to a file-based sink is idempotent."""
