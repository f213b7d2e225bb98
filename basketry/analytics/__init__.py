"""Reports on products, baskets and customers."""
