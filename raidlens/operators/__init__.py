"""DataFrame operators over typed combat events."""
