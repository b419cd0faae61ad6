"""Column expressions for event timestamps, JSON serialization and validation."""
