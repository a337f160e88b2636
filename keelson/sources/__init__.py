"""Readers and writers for the passenger manifest feeds."""
