"""Operators of the storefront analytics library."""
