"""Jobs that chain several stages: the full run, restarts and recrawls."""
