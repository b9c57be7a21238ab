"""Feature definitions, implemented as DataFrame transformations."""
