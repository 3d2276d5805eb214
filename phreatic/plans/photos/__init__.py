"""Jobs for the photo store and its audit table."""
