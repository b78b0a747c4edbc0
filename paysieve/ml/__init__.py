"""Feature engineering, training set balancing, classifiers and scoring for payments."""
