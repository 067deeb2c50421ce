"""Shared helpers for the corpus operators."""
