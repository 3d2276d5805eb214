"""Jobs for the outbox and webhook delivery."""
