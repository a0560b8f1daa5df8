"""Readers and writers for delivered CSV files, stored tables and job outputs."""
