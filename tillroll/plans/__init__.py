"""End-to-end plans: recent purchases, the three reports, their variants and batch jobs."""
