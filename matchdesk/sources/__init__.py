"""Readers for the input tables and load scripts, and storage for results."""
