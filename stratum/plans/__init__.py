"""The company / review / policy warehouse: Silver cleaning, Gold star schema, marts and reports."""
