"""Jobs that chain operators into pipeline stages and write their outputs to a workspace."""
