"""Plans of the storefront analytics library."""
