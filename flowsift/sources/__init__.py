"""Readers and writers for captures, stage outputs and model bundles."""
