"""Sources of the storefront analytics library."""
