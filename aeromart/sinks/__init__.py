"""Warehouse table storage and write operations."""
