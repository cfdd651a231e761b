"""Jobs that touch storage: the on-disk warehouse, requested runs and the CSV exports."""
