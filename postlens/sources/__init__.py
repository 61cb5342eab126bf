"""Readers for the post archive, the stored tables and landed chunk files."""
