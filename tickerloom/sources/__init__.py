"""Readers for the raw inputs, and writers for output tables and files."""
