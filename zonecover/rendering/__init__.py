"""Render presence maps as SVG and PNG files."""
