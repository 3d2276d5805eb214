"""Column expressions, plus per-row helpers for the few that require Python UDFs."""
