"""DataFrame-to-DataFrame steps of the flight jobs."""
