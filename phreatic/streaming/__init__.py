"""Streaming jobs. Each takes streaming DataFrames and a directory, and returns a job that can be started."""
