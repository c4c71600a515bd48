"""Streaming of the storefront analytics library."""
