"""Writers of the delivered tables."""
