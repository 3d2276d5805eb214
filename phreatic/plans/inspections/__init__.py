"""Jobs for the inspection history."""
