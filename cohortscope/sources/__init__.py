"""Readers of uploaded files and writers of catalogue snapshots and exports."""
