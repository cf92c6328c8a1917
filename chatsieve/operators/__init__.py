"""DataFrame transformations for moderation, shared by batch and streaming jobs."""
