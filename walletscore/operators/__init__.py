"""DataFrame transformations, from cleaning to reporting."""
