"""Batch jobs: each reads its input paths and writes tables to an output folder."""
