"""Readers and writers for raw inputs, stored tables, file exports and databases."""
