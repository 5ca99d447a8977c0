"""Batch jobs that read one layer and write the next. Errors always propagate to the caller."""
