"""Business logic for the debt register and its reports, as DataFrame transformations."""
