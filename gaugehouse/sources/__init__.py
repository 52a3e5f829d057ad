"""Input readers and output writers. Files are never deleted or overwritten: a rerun adds a new version."""
