"""Readers of the landing tables and writers of the cleaned datasets."""
