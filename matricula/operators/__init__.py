"""Generic DataFrame transformations, independent of admissions logic and table storage."""
