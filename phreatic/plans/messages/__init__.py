"""Jobs for the message log and the readings it contains."""
