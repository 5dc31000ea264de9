"""Whole jobs. Each takes a session and its inputs, stores what it publishes and returns its result."""
