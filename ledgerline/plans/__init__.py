"""Jobs composed from the operators: silver, gold, reports, quality and loads."""
