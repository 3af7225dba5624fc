"""DataFrame -> DataFrame operators; none does I/O."""
