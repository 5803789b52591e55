"""DataFrame -> DataFrame operators of the versioned history."""
