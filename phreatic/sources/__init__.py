"""Source readers. Each declares a schema and fails on input that does not match it."""
