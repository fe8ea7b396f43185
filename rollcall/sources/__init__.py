"""Readers for the landed tables, batch and streaming, with declared schemas."""
