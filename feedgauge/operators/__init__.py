"""Product metrics implemented as DataFrame transformations."""
