"""Price history reports, implemented as DataFrame transformations."""
