"""Data quality checks on delivered files, Bronze rows, stored trips and database loads."""
