"""Warehouse layers and downstream analyses."""
