"""DataFrame -> DataFrame operators of the scoring plan."""
