"""DataFrame transformations, each of which processes all sessions at once."""
