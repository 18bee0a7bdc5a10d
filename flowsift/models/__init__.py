"""The six classifier types and their training experiments."""
