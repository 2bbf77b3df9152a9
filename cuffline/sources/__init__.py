"""Input sources: stored tables, directories and Kafka topics read with explicit schemas."""
