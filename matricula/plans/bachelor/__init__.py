"""Bachelor admissions: applications, exam results, contracts and criteria."""
