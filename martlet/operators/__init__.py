"""DataFrame operators: mart builders, quality checks, KPIs and analyses."""
