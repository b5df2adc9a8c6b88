"""DataFrame operators: transforms, reports, profiles, windows and series."""
