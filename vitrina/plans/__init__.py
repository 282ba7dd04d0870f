"""Jobs of the warehouse: marts, checks, loads, serving copies and whole runs."""
