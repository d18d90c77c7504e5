"""Readers for tables, price files and workbooks, and writers for results."""
