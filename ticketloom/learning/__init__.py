"""Small models trained on tickets: themes, severity, duplicates, projections and a search index."""
