"""Readers for tables, folders of uploaded files and the message broker."""
