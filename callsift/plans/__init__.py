"""Jobs composed from the operators: the stages, the one-job pipeline and the per-file load."""
