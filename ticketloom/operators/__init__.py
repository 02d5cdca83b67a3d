"""Domain-specific DataFrame transformations for tickets, allowlists and clusters."""
