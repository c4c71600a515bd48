"""Functions of the storefront analytics library."""
