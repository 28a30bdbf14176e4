"""DataFrame operators over the cleaned findings table."""
