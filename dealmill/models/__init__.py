"""ML models. Predictive models train on data before a test year and are evaluated on that year."""
