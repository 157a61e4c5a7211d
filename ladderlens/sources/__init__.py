"""Readers for the raw log and input tables, and writers for tables and reports."""
