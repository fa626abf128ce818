"""DataFrame-to-DataFrame operators. Each takes column names and parameters as arguments and
composes with ``DataFrame.transform``."""
