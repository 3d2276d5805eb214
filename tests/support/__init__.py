"""Test data builders, assertion helpers and a sequential reference model."""
