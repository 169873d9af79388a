"""DataFrame-to-DataFrame operators: pure functions, no I/O."""
