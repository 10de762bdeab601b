"""Read-only reports on the feed, implemented as DataFrame transformations."""
