"""Parse raw CSV records, spreadsheets and rate responses into typed rows, with a reason for each rejected record."""
