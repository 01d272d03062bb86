"""Readers for the input tables and for downloaded price files."""
