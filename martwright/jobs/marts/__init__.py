"""Jobs that build data marts for analysts."""
