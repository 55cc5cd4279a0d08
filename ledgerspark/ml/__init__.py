"""Model training and inference for classifying descriptions into categories."""
