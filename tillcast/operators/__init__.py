"""DataFrame transformations for cleaning, loading and store maintenance."""
