"""Where the jobs read from and write to."""
