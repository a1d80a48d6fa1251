"""DataFrame operators of the sales report."""
