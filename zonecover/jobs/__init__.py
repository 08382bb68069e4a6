"""Batch entry points that read inputs, write to an output folder and are safe to rerun."""
