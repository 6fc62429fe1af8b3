"""Parquet-backed warehouse: commits, setup, calendar dimension, views and export."""
