"""Readers with explicit schemas, table writers and atomic table commits."""
