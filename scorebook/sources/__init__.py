"""Readers for folders, ZIP archives, landing logs and exported tables."""
