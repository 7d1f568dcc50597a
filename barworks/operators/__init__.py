"""DataFrame -> DataFrame operators; none collects data or reads the clock."""
