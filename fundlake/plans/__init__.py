"""Batch ETL jobs for cleaning, loading, reporting and incremental updates."""
