"""DataFrame-to-DataFrame operators over stored bars."""
