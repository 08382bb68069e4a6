"""Lightweight statistical models fitted from Spark aggregates over the full dataset."""
