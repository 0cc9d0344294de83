"""Readers for raw files and input tables, and storage for staged tables and marts."""
