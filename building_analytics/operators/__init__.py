"""DataFrame operators over the building registry."""
