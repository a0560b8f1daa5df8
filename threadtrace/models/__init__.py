"""Statistical models that support review, using only structure and timing, never text or ids."""
