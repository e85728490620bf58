"""DataFrame transformations for revenue, GMV, status and buyer analytics."""
