"""Readers for the store tables and for the landing area of CSV files."""
