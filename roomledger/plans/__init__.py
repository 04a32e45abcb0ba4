"""Hotel jobs composed from the generic operators."""
