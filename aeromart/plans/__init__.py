"""End-to-end jobs that combine sources and operators and write to a warehouse."""
