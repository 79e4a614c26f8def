"""Readers for landed data: tables, snapshot CSV files and weather API payloads."""
