"""Column functions: reporting periods and feed value text."""
