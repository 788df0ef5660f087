"""Table builds and reports, each a DataFrame -> DataFrame function."""
