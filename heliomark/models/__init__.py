"""Model training, selection and scoring for site-day data."""
