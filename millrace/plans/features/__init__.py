"""Model inputs as standalone tables: category indices, feature vectors and train/test splits."""
