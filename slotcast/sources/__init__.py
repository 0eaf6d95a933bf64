"""Read extracts and persist tables, reports and models so that an interrupted job can resume."""
