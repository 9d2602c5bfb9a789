"""Jobs composed from the operators: cursors, runs, loads, reports, models."""
