"""Structured Streaming versions of the cleaning job and its running reports."""
