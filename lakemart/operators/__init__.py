"""DataFrame-to-DataFrame operators: mart build, checks, profiles, breakdowns, report."""
