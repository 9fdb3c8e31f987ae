"""ML models for the feeds. Supervised models train on historical data and score recent years."""

# Rows from this year onward are held out for scoring and never used in training.
FIRST_SCORED_YEAR = 2022
