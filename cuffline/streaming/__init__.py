"""Structured Streaming jobs that can be stopped, killed and restarted at any point."""
