"""Runnable jobs: each takes a session and a database folder and returns a DataFrame."""
