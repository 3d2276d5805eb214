"""Jobs for the instrument register and the catalog published from it."""
