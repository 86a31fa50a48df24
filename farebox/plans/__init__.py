"""End-to-end jobs: each reads named tables from a lake folder and returns a DataFrame."""
