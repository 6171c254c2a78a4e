"""Writers for results, entities, evaluation tables and reports, and their readers."""
