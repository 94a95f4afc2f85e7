"""Customer service jobs: serving tables, search, screens and staff change requests."""
