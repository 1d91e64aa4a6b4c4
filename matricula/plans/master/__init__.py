"""Master admissions: contracts, payment schedules, payments, criteria and the seat plan."""
