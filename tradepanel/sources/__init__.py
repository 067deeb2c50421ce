"""Readers for the raw inputs: tables, directories of CSV files and nested ZIP archives."""
