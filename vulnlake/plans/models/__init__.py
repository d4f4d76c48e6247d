"""Machine learning models that impute missing values."""
