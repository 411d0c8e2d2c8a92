"""Readers and writers: raw input tables, published warehouse runs and
chart-dataset exports."""
