"""DataFrame -> DataFrame operators of incremental loading."""
